"""Deduplication by key.

These operators use aggregations instead of ranking windows: partial aggregation reduces each key to
one row per task, so a hot key costs no more than any other. Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.key_filter import probe_bloom_filter, build_bloom_filter
from fleetmart.operators.skew import key_hash
from fleetmart.sources.scratch import materialize


def source_order(df: DataFrame) -> Column:
    """Return the sort key for source order: `src_seq` if present, otherwise the row's values.

    Values are compared column by column, nulls last. In both cases the sort key is never null, and
    only exact duplicates tie.
    """
    if "src_seq" in df.columns:
        return F.col("src_seq")
    pairs = ((F.isnull(name).alias(f"_lacks_{name}"), name) for name in df.columns)
    return F.struct(*(field for pair in pairs for field in pair))


def first_per_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key in source order, with any `aggregates` over all its rows."""
    return _deduplicate_by_key(
        df, keys, F.min_by(_non_key_struct(df, keys), source_order(df)), aggregates
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return one row per key: the one with the greatest `order_by` value."""
    return _deduplicate_by_key(
        df, keys, F.max_by(_non_key_struct(df, keys), order_by), {}
    )


def first_per_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the first row of each non-null id. Only these columns are shuffled."""
    non_null_df = df.filter(F.col(key).isNotNull())
    first_row = F.min_by(F.struct(*columns), source_order(df))
    return non_null_df.groupBy(key).agg(first_row.alias("_row")).select(key, "_row.*")


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add `flag_col`, which is false on one copy of each key's first row and true on the rest.

    Only key hashes are counted, and rows with a unique key are never shuffled. Candidate duplicates
    are materialized with row ids, which distinguish even exact copies and distribute them evenly.
    """
    hashed_key = key_hash(keys)
    duplicate_hashes = (
        df.groupBy(hashed_key.alias("hash")).count().filter(F.col("count") > 1)
    )
    candidates = probe_bloom_filter(
        df, hashed_key, build_bloom_filter(duplicate_hashes, F.col("hash")), flag_col
    ).filter(flag_col)
    candidates = materialize(
        candidates.withColumn("_number", F.monotonically_increasing_id())
    )
    # The candidates produce an identical Bloom filter, and are cheaper to read than the counts.
    unique_df = probe_bloom_filter(
        df, hashed_key, build_bloom_filter(candidates, hashed_key), flag_col
    ).filter(~F.col(flag_col))

    first_id = F.min_by("_number", F.struct(source_order(df), "_number")).alias(
        "_first"
    )
    first_ids_df = candidates.groupBy(*keys).agg(first_id).select("_first")
    joined_df = candidates.join(
        first_ids_df, F.col("_number") == F.col("_first"), "left"
    )
    return unique_df.union(joined_df.select(*df.columns, F.isnull("_first")))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduped_df = df.groupBy(*keys).agg(row_selector.alias("_row"), *agg_exprs)
    return deduped_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
