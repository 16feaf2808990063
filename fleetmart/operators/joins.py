"""Skew-tolerant many-to-one joins."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.operators.rows import get_shuffle_partitions
from fleetmart.operators.skew import find_hot_keys, key_hash
from fleetmart.sources.scratch import materialize

_SAMPLES_PER_SALT = 4
_LARGE_GROUPS_PER_TASK = 4
_MAX_LARGE_GROUPS = 50_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a table with one row per key, such as an aggregate. Null keys never match.

    Spark broadcasts `lookup` if it is small enough, and otherwise splits skewed partitions across
    tasks. That skew join optimization requires both sides to come directly from a shuffle, which
    an aggregate on the join key does not. Filtering null keys out of `lookup` and using null-safe
    equality matches the same rows while forcing a separate shuffle on that side.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(non_null_lookup, join_condition, how).drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[Row] | None = None,
) -> DataFrame:
    """Run a `lookup_join` on unaggregated rows, salting hot keys to mitigate skew.

    By default, `hot` keys are detected from `df`, which should then be materialized. The salt is
    derived from the input partition ID, so it distributes even identical rows and is stable across
    task retries. Only the hot keys in `lookup` are replicated, once per salt. A key's salt count is
    proportional to its sampled row count, so the sample size bounds the replication.
    """
    hashes_by_tier = defaultdict(list)
    for key in find_hot_keys(df, keys) if hot is None else hot:
        hashes_by_tier[2 ** (key.samples // _SAMPLES_PER_SALT).bit_length()].append(
            key.key_hash
        )
    if not hashes_by_tier:
        return lookup_join(df, lookup, keys, how)
    tiers = [
        F.when(key_hash(keys).isin(hashes), n) for n, hashes in hashes_by_tier.items()
    ]
    num_salts = F.coalesce(*tiers, F.lit(1))
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def flag_existing_keys(
    df: DataFrame, key: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's `key` exists in `ids.id`, which may contain duplicates."""
    lookup = (
        ids.select(F.col("id").alias(key)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, lookup, [key]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], min_rows: int = 1, **aggs: Column
) -> DataFrame:
    """Add `group_rows` and any other `aggs` over each row's group, like a window aggregate.

    Rows with a null key and groups with fewer than `min_rows` rows are dropped. Aggregates of large
    groups are broadcast, so their rows are never shuffled. A group is large if it exceeds a fixed
    fraction of the rows, which bounds the broadcast size. `df` is read several times and should be
    materialized.
    """
    keys = list(keys)
    non_null = df.filter(all_not_null(*keys))
    exprs = [
        expr.alias(name) for name, expr in {"group_rows": F.count("*"), **aggs}.items()
    ]
    groups = materialize(
        non_null.groupBy(*keys).agg(*exprs).filter(F.col("group_rows") >= min_rows)
    )

    max_large_groups = min(
        _LARGE_GROUPS_PER_TASK * get_shuffle_partitions(df), _MAX_LARGE_GROUPS
    )
    threshold = groups.agg(F.sum("group_rows")).fillna(0).first()[0] // max_large_groups
    is_large = F.col("group_rows") > threshold
    large_groups = F.broadcast(groups.filter(is_large))
    remaining = non_null.join(large_groups, keys, "left_anti").join(
        groups.filter(~is_large), keys
    )
    return non_null.join(large_groups, keys).unionByName(remaining)
