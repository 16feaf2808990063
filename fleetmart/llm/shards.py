"""Aggregate hashed keys across a corpus and join the totals back to their source documents.

A corpus has about as many n-grams as words, and one Spark row each would be many times larger than
the text, so they are shuffled in packed batches. Documents are hash-partitioned into blocks of
bounded size. Each block pre-aggregates its entries by key and sends one row to each shard, a range
of hash values. A shard aggregates its input into one partition of the table and returns the key's
total for every entry. Even a hot key reaches its shard at most once per block.

Blocks and totals depend only on row values, so any failed task can be recomputed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import text_bytes
from fleetmart.llm.hashing import mark_run_starts
from fleetmart.operators.rows import union_all

# A task needs about 25 times this much memory. Larger blocks produce fewer, larger shuffle rows.
DEFAULT_BLOCK_BYTES = 8 << 20

_BYTES_PER_ROW = 32
_ENTRIES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32(), "values": pa.binary()}
)


class KeyGroups:
    """Occurrences grouped by key, where the key is given as one or more arrays of 64-bit hashes."""

    def __init__(self, *key_parts: np.ndarray):
        self.order = np.argsort(key_parts[0])
        is_run_start = np.array(
            [mark_run_starts(part[self.order]) for part in key_parts]
        )
        if (is_run_start[1:] > is_run_start[0]).any():
            self.order = np.lexsort(key_parts[::-1])
            is_run_start = np.array(
                [mark_run_starts(part[self.order]) for part in key_parts]
            )
        self._starts = np.flatnonzero(is_run_start.any(axis=0))
        self.distinct = np.array([part[self.order[self._starts]] for part in key_parts])
        self.counts = np.diff(self._starts, append=len(self.order))

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-occurrence values into one value per distinct key."""
        return combine.reduceat(values[self.order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values into one value per occurrence."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.counts)
        return expanded


@dataclass(frozen=True)
class Block:
    """The data passed to a task for one block of documents."""

    doc_ids: pa.ChunkedArray
    texts: list[bytes]
    answers: list[np.ndarray]
    """One array per lookup table, holding the total for each key that the block sent to it."""


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about `block_bytes` of text.

    Null texts are treated as empty.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES):
        df = documents.select(
            F.col("doc_id").cast("long"), text_bytes("text").alias("text")
        )
        total_bytes = (
            df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(total_bytes / block_bytes), parallelism)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        compressed_text = F.arrow_udf(_compress, "binary")("text")
        with_block_ids = df.select(
            block_id.alias("block"), "doc_id", compressed_text.alias("text")
        )
        self._rows = with_block_ids.repartitionById(self.count, "block")

    def apply(
        self, function: Callable[[Block], pa.Table], schema: str, *lookups: DataFrame
    ) -> DataFrame:
        """Apply `function` to each block, with the block's totals from `lookups` attached."""
        return self._each(lambda _, block: function(block), schema, lookups)

    def entries(
        self,
        function: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        *lookups: DataFrame,
        shards: int | None = None,
    ) -> DataFrame:
        """Pack the `KeyGroups.distinct` keys and integer values from `function` by shard."""
        num_shards = shards or self.count
        return self._each(
            lambda block_id, block: _partition_by_shard(
                block_id, *function(block), num_shards
            ),
            "shard int, block int, keys binary, values binary",
            lookups,
        )

    def _each(
        self, function: Callable, schema: str, lookups: tuple[DataFrame, ...]
    ) -> DataFrame:
        num_tables = len(lookups)

        def process_block(rows: pa.Table, lookup_rows: pa.Table | None) -> pa.Table:
            decompress = zstandard.ZstdDecompressor().decompress
            texts = [decompress(text) for text in rows["text"].to_pylist()]
            totals = [
                _unpack_totals(lookup_rows, table_index)
                for table_index in range(num_tables)
            ]
            return function(
                rows["block"][0].as_py(), Block(rows["doc_id"], texts, totals)
            )

        blocks = self._rows.groupBy("block")
        if not lookups:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        tagged_lookups = union_all(
            df.withColumn("table", F.lit(i)) for i, df in enumerate(lookups)
        )
        lookups_by_block = tagged_lookups.repartitionById(self.count, "block").groupBy(
            "block"
        )
        return blocks.cogroup(lookups_by_block).applyInArrow(process_block, schema)


def join_totals(entries: DataFrame, combine: np.ufunc, shards: int) -> DataFrame:
    """Aggregate values by key across all `entries` and join each key's total back to its entries.

    Entries with a null `block` contribute to the totals but are excluded from the output.
    """

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        values = _unpack(rows["values"])
        key_arrays = [
            block_keys.reshape(-1, len(block_values))
            for block_keys, block_values in zip(
                _unpack(rows["keys"]), values, strict=True
            )
        ]
        for block_keys in key_arrays:
            np.cumsum(block_keys[0], out=block_keys[0])
        key_groups = KeyGroups(*np.concatenate(key_arrays, axis=1))
        totals = key_groups.reduce(combine, np.concatenate(values))
        joined = np.split(
            key_groups.spread(totals),
            np.cumsum([len(block_values) for block_values in values])[:-1],
        )
        return pa.table(
            [rows["shard"], rows["block"], _pack(joined)], schema=_TOTALS_SCHEMA
        ).drop_null()

    by_shard = entries.repartitionById(shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(aggregate_shard, "shard int, block int, values binary")


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(text.as_py()) for text in texts], pa.binary())


def _partition_by_shard(
    block_id: int, keys: np.ndarray, values: np.ndarray, shards: int
) -> pa.Table:
    """Return one row per shard. The keys are sorted, so their leading hashes are delta-encoded."""
    shard_ids = (keys[0] >> 32) * shards >> 32
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    encoded_keys = keys.copy()
    encoded_keys[0, 1:] -= keys[0, :-1]
    encoded_keys[0, starts] = keys[0, starts]
    packed = [
        _pack(np.split(column, starts, axis=-1)[1:])
        for column in (encoded_keys, values)
    ]
    return pa.table(
        [shard_ids[starts].tolist(), [block_id] * len(starts), *packed],
        schema=_ENTRIES_SCHEMA,
    )


def _unpack_totals(lookup_rows: pa.Table, table_index: int) -> np.ndarray:
    rows = lookup_rows.filter(lookup_rows["table"].to_numpy() == table_index).sort_by(
        "shard"
    )
    return np.concatenate([np.empty(0, np.int64), *_unpack(rows["values"])])


def _pack(arrays: list[np.ndarray]) -> list[bytes]:
    """Compress 64-bit integers one byte plane at a time, so unused bytes take little space."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for array in arrays:
        stream = compressor.compressobj(array.nbytes)
        planes = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in array.ravel().view(np.uint8).reshape(-1, 8).T
        ]
        packed.append(b"".join(planes) + stream.flush())
    return packed


def _unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(data.as_py()), np.uint8).reshape(8, -1)
        for data in packed
    )
    return [plane.T.flatten().view(np.int64) for plane in planes]
