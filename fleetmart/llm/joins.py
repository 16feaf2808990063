"""Joins that use Bloom filters to avoid shuffling wide rows, and salting to handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import unique_column_name
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.key_filter import probe_bloom_filter, build_bloom_filter

# One bucket per bit of the 64-bit mask that tracks which salts a group uses.
_NUM_SALT_BUCKETS = 64


def possible_matches(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose `key` is in `keys_df.key`, plus Bloom filter false positives.

    `df` is not shuffled.
    """
    flag_col = unique_column_name(df, "possible")
    bloom_filter = build_bloom_filter(keys_df, F.col("key"))
    return (
        probe_bloom_filter(df, key, bloom_filter, flag_col)
        .filter(F.col(flag_col))
        .drop(flag_col)
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized lookup table on `key`, adding its `note` column as `output_col`."""
    flag_col = unique_column_name(df, "possible")
    join_key = unique_column_name(df, "key")
    flagged_df = probe_bloom_filter(
        df, key, build_bloom_filter(lookup_df, F.col("key")), flag_col
    )
    joined_df = lookup_join(
        flagged_df.filter(F.col(flag_col)).withColumn(join_key, key),
        lookup_df.select(F.col("key").alias(join_key), F.col("note").alias(output_col)),
        [join_key],
    )
    unmatched_df = flagged_df.filter(~F.col(flag_col)).withColumn(
        output_col, F.lit(None)
    )
    return joined_df.drop(join_key).union(unmatched_df).drop(flag_col)


def find_rows_with_duplicate_keys(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Return rows with a duplicate key, adding that key's row count (`group_rows`) and `aggs`.

    Aggregates are partially computed before the shuffle. Rows are salted by `doc_id`, and each
    group's aggregates are replicated only to the salts it uses, so hot keys are spread across
    partitions without a separate pass to detect skew.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_salt"))
    )
    agg_exprs = [
        expr.alias(name) for name, expr in {"group_rows": F.count("*"), **aggs}.items()
    ]
    groups_df = (
        salted_df.groupBy(key)
        .agg(*agg_exprs, salt_mask.alias("_salts"))
        .filter(F.col("group_rows") > 1)
        .withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        .filter(F.getbit("_salts", "_salt") == 1)
        .drop("_salts")
    )
    return lookup_join(salted_df, groups_df, [key, "_salt"], "inner").drop("_salt")
