"""Offset tracking that splits growing sources into numbered batches for exactly-once processing."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.times import from_micros, to_micros
from fleetmart.operators.rows import union_all
from fleetmart.records import Tables
from fleetmart.sources import filesystem

log = logging.getLogger(__name__)

# A source offset is a row's `recordedat`, in epoch microseconds, and its `src_seq`.
Offset = list[int]
SourceOffsets = dict[str, Offset]

_INITIAL_OFFSET: Offset = [-(2**62), 0]
_MAX_SEQUENCE = 2**63 - 1


class OffsetTracker:
    """A durable checkpoint of the source offsets that have been applied to a target table.

    Each batch's end offsets are written ahead of processing. After a failure, the batch is
    replayed with the same ID and the same rows, even if the sources have grown since.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/progress"

    def catch_up(
        self,
        sources: Tables,
        process_batch: Callable[[Tables, int], None],
        cutoffs: Sequence[str] = (),
    ) -> None:
        """Process any rows recorded since the last call as the next batch.

        The first call creates one extra batch for each of the `cutoffs`. New rows whose
        `recordedat` precedes the committed offset cannot be identified and only trigger a warning.
        """
        checkpoint_files = filesystem.list_names(self._spark, self._folder)
        plan_files = [name for name in checkpoint_files if name.endswith(".json")]
        if not plan_files:
            start_offsets = dict.fromkeys(sources, _INITIAL_OFFSET)
            end_offsets, row_counts = _get_end_offsets_and_counts(
                sources, start_offsets
            )
            cutoff_offsets = [
                {
                    name: min(end_offsets[name], _offset_before(cutoff))
                    for name in end_offsets
                }
                for cutoff in cutoffs
            ]
            self._apply(
                self._note(
                    0, [start_offsets, *cutoff_offsets, end_offsets], row_counts
                ),
                sources,
                process_batch,
            )
            return

        plan = json.loads(
            filesystem.read_text(self._spark, f"{self._folder}/{plan_files[-1]}")
        )
        self._apply(plan, sources, process_batch)
        committed_offsets = plan["places"][-1]
        end_offsets, new_row_counts = _get_end_offsets_and_counts(
            sources, committed_offsets
        )
        row_counts = {
            name: plan["sizes"][name] + new_row_counts[name] for name in sources
        }
        for name, df in sources.items():
            if (backdated_count := df.count() - row_counts[name]) > 0:
                log.warning(
                    "%d rows of %s are backdated and need a rebuild.",
                    backdated_count,
                    name,
                )
        if end_offsets != committed_offsets:
            next_batch_id = plan["first"] + len(plan["places"]) - 1
            self._apply(
                self._note(next_batch_id, [committed_offsets, end_offsets], row_counts),
                sources,
                process_batch,
            )

    def _note(
        self,
        first_batch_id: int,
        offsets: list[SourceOffsets],
        row_counts: dict[str, int],
    ) -> dict:
        plan = {"first": first_batch_id, "places": offsets, "sizes": row_counts}
        filesystem.write_text(
            self._spark, f"{self._folder}/{first_batch_id:012d}.json", json.dumps(plan)
        )
        return plan

    def _apply(
        self, plan: dict, sources: Tables, process_batch: Callable[[Tables, int], None]
    ) -> None:
        for batch_id, (start, end) in enumerate(
            pairwise(plan["places"]), plan["first"]
        ):
            commit_marker = f"{self._folder}/{batch_id:012d}.done"
            if not filesystem.exists(self._spark, commit_marker):
                batch_filters = {
                    name: _is_after_offset(start[name]) & ~_is_after_offset(end[name])
                    for name in sources
                }
                process_batch(
                    {
                        name: df.filter(batch_filters[name])
                        for name, df in sources.items()
                    },
                    batch_id,
                )
                filesystem.touch(self._spark, commit_marker)


def _get_end_offsets_and_counts(
    sources: Tables, start_offsets: SourceOffsets
) -> tuple[SourceOffsets, dict[str, int]]:
    """Return each source's end offset and the number of rows after its start offset."""
    max_offset = F.max(F.array(to_micros("recordedat"), "src_seq"))
    source_stats = union_all(
        df.filter(_is_after_offset(start_offsets[name])).agg(
            F.lit(name).alias("name"),
            max_offset.alias("last"),
            F.count("*").alias("gained"),
        )
        for name, df in sources.items()
    ).collect()
    end_offsets = {
        row.name: row.last or start_offsets[row.name] for row in source_stats
    }
    return end_offsets, {row.name: row.gained for row in source_stats}


def _offset_before(cutoff: str) -> Offset:
    since_epoch = datetime.fromisoformat(str(cutoff)) - datetime(1970, 1, 1)
    return [since_epoch // timedelta(microseconds=1) - 1, _MAX_SEQUENCE]


def _is_after_offset(offset: Offset) -> Column:
    """Match rows after `offset`, comparing to literals so predicate pushdown skips older files."""
    recorded_at = F.col("recordedat")
    offset_ts = from_micros(F.lit(offset[0]))
    return (recorded_at > offset_ts) | (
        (recorded_at == offset_ts) & (F.col("src_seq") > offset[1])
    )
