"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton of the benchmark items, which tracks
the longest match at every word. Documents are never shuffled: the items are broadcast, and each
task builds the automaton from them.
"""

import math
import re
from collections.abc import Callable, Iterable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import (
    apply_text_udf,
    transform_texts,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from fleetmart.llm.suffix_automaton import SuffixAutomaton
from fleetmart.sources.scratch import RollingCheckpoint

# An automaton uses about 150 times as much memory as the text it indexes.
DEFAULT_AUTOMATON_BYTES = 1 << 20

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISATION_TABLE = bytes(
    c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)
).lower()

_HITS_SCHEMA = "spans array<array<int>>, items array<string>"
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, longest_span long, item_ids array<string>, contaminated boolean,"
    " cut_text string"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    automaton_bytes: int = DEFAULT_AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    a hit if it is part of a `window`-word match with an item, or a full match of a shorter item.

    - `n_words`, `n_hit` and `longest_span`: the word count, hit count and longest run of hits.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `contaminated`: whether there are hits and they cover at least `coverage_percent` of words.
    - `cut_text`: the text with matched spans removed, or null if there are none.

    A benchmark larger than `automaton_bytes` is hash-partitioned into shards of about that size.
    Each shard takes one pass over the documents, and the result is the same. Rows are evaluated
    independently, including duplicates. Null text in either input has no words. Items with a null
    id still produce hits but are omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    items_df = items_df.filter(F.length("text") > 0).distinct()
    item_bytes = F.length("text") + F.length(text_bytes("item_id"))
    n_shards = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / automaton_bytes
    )

    def match_shard(
        shard: int, prev_hits: Column, build_result: Callable, result_type: str
    ) -> Column:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        items_bc = documents.sparkSession.sparkContext.broadcast(
            list(map(tuple, shard_df.collect()))
        )
        return apply_text_udf(
            lambda: _build_matcher(items_bc, window, build_result),
            result_type,
            "text",
            prev_hits,
        )

    def summarize_hits(
        text: bytes, n_words: int, spans: list, item_ids: list[str]
    ) -> tuple:
        lengths = [end - start for start, end in spans]
        contaminated = bool(spans) and 100 * sum(lengths) >= coverage_percent * n_words
        cleaned_text = _remove_spans(text, spans) if spans else None
        return (
            n_words,
            sum(lengths),
            max(lengths, default=0),
            item_ids,
            contaminated,
            cleaned_text,
        )

    hits_col = unique_column_name(documents, "hits")
    checkpoint = RollingCheckpoint(documents.sparkSession)
    df = documents.withColumn(hits_col, F.lit(None).cast(f"struct<{_HITS_SCHEMA}>"))
    for shard in range(1, n_shards):
        merged_hits = match_shard(
            shard, F.col(hits_col), lambda _text, _n_words, *hits: hits, _HITS_SCHEMA
        )
        df = checkpoint.store(df.withColumn(hits_col, merged_hits))
    return with_struct_fields(
        df, match_shard(0, F.col(hits_col), summarize_hits, _CONTAMINATION_SCHEMA)
    ).drop(hits_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents that reach the coverage threshold and remove matched spans from the rest.

    The input columns are preserved. See `find_contamination` for `options` and edge cases.
    """

    def remove_contamination(df: DataFrame) -> DataFrame:
        filtered_df = find_contamination(df, benchmark, **options).filter(
            ~F.col("contaminated")
        )
        return filtered_df.withColumn("text", F.coalesce("cut_text", "text"))

    return transform_texts(documents, remove_contamination)


def _build_matcher(
    items_bc: Broadcast, window: int, build_result: Callable
) -> Callable:
    """Return a function that matches a text against the items and merges in any previous hits."""
    automaton = SuffixAutomaton(
        [(item_id, _tokenize(text)) for item_id, text in items_bc.value], window
    )

    def match_text(text: bytes, prev_hits: dict | None) -> tuple:
        words = _tokenize(text)
        spans, matched_ids = automaton.find(words)
        if prev_hits:
            spans += map(tuple, prev_hits["spans"])
            matched_ids.update(prev_hits["items"])
        return build_result(
            text, len(words), _merge_spans(spans), sorted(matched_ids - {None})
        )

    return match_text


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(text: bytes, spans: list[list[int]]) -> str:
    word_offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALISATION_TABLE))
    ]
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_offsets[start][0]])
        cursor = word_offsets[end - 1][1]
    return b"".join([*segments, text[cursor:]]).decode(errors="replace")
