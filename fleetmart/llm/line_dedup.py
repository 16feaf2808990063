"""Deduplicate runs of lines that repeat across a corpus, such as headers, footers and licences.

Texts are split into chunks wherever a rolling hash over their line hashes is a strict local
minimum (Bjørner et al., "Content-dependent Chunking for Differential Compression", 2010). A
boundary depends only on nearby lines, so the interior of a repeated passage is chunked identically
wherever it appears. Chunk hashes only identify candidate duplicates; byte equality confirms them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import let, transform_texts, unique_column_name
from fleetmart.llm.joins import join_lookup, possible_matches
from fleetmart.operators.joins import salted_join
from fleetmart.sources.scratch import materialize


def split_line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split text into content-defined chunks. Joining them with newlines restores the text.

    The rolling hash at a line covers the `window` lines ending at that line. A chunk starts at each
    line whose hash is lower than those of the `radius` lines on either side. A chunk therefore has
    more than `radius` lines, unless the whole text is shorter, and 2 * `radius` + 1 on average.
    """

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            terms = (
                _rotate_left(F.get(line_hashes, index - offset), offset)
                for offset in range(window)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return F.transform(line_hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            is_local_min = (index > radius) & (index < F.size(hashes) - radius)
            for offset in range(1, radius + 1):
                is_local_min &= hashes[index] < F.least(
                    hashes[index - offset], hashes[index + offset]
                )
            return (index == 0) | (index == F.size(hashes)) | is_local_min

        return F.filter(F.sequence(F.lit(0), F.size(hashes)), is_boundary)

    def build_chunks(lines: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: F.array_join(
                    F.slice(lines, boundaries[i] + 1, end - boundaries[i]), "\n"
                ),
            )

        line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(let(line_hashes, compute_rolling_hashes), find_boundaries), split_at
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), build_chunks)


def remove_repeated_lines(
    documents: DataFrame, window: int = 2, radius: int = 1, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate chunks from `text` and add `n_chunks_removed`. No rows are dropped.

    Only chunks with at least `min_lines` non-blank lines are considered. The first occurrence,
    ordered by `doc_id` and then by position in the text, is kept. A later duplicate of an entire
    text may therefore end up empty.

    Null and empty texts are unchanged. Null IDs sort last, and texts that share an ID are ordered
    by hash. Rows with the same ID and text are treated as one document and get the same result.
    """
    if min(window, radius, min_lines) < 1:
        raise ValueError("window, radius and min_lines must be at least 1")
    chunks = split_line_chunks(F.col("text"), window, radius)
    document_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    num_nonblank_lines = F.size(
        F.filter(F.split("chunk", "\n"), lambda line: line.rlike(r"\S"))
    )
    occurrences = (
        documents.select(document_key.alias("document"), "text")
        .select("document", F.posexplode_outer(chunks).alias("number", "chunk"))
        .filter(num_nonblank_lines >= min_lines)
    )

    chunk_hash = F.xxhash64("chunk")
    position = F.struct("document", "number")
    hash_counts = occurrences.groupBy(chunk_hash.alias("key")).count()
    duplicate_hashes = materialize(hash_counts.filter(F.col("count") > 1).select("key"))
    candidates = materialize(
        possible_matches(occurrences, chunk_hash, duplicate_hashes)
    )
    first_occurrences = candidates.groupBy("chunk").agg(
        F.min(position).alias("original")
    )
    removals = materialize(
        salted_join(candidates, first_occurrences, ["chunk"], "inner")
        .filter(position != F.col("original"))
        .groupBy(F.col("document").alias("key"))
        .agg(F.collect_set("number").alias("note"))
    )

    removed_col = unique_column_name(documents, "removed")

    def join_remaining_chunks(doc_chunks: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_chunks) - 1), removed_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: doc_chunks[index]), "\n"
        )

    has_removals = F.isnotnull(removed_col)
    output_columns = {
        "text": F.when(has_removals, let(chunks, join_remaining_chunks)).otherwise(
            F.col("text")
        ),
        "n_chunks_removed": F.when(has_removals, F.size(removed_col)).otherwise(0),
    }
    return (
        join_lookup(documents, document_key, removals, removed_col)
        .withColumns(output_columns)
        .drop(removed_col)
    )


def drop_repeated_lines(documents: DataFrame, **chunk_options: int) -> DataFrame:
    """Apply `remove_repeated_lines`, then drop the added column and any rows it made blank."""

    def deduplicate(df: DataFrame) -> DataFrame:
        cleaned = remove_repeated_lines(df, **chunk_options)
        return cleaned.filter(
            (F.col("n_chunks_removed") == 0) | F.col("text").rlike(r"\S")
        )

    return transform_texts(documents, deduplicate)


def _rotate_left(value: Column, bits: int) -> Column:
    value = F.coalesce(value, F.lit(0).cast("long"))
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
