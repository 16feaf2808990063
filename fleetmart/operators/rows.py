"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COPIES_PER_BLOCK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(F.lit(False))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per mapping, e.g. to unpivot aggregates.

    Each mapping is from column names to columns or literals. All must have the same keys.
    """
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(name) for name, v in row.items()))
                for row in rows
            )
        )
    )


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times, with `is_copy` true on all but its first occurrence.

    This reverses a group-by count of identical rows. The first block of copies needs no shuffle.
    Further blocks are repartitioned before being exploded, so a row with billions of copies is
    neither held in one array nor written by one task.
    """
    block_size = F.lit(_COPIES_PER_BLOCK)

    def explode_block(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(1), F.least(block_size, count)))

    first_block = df.filter(times > 0).withColumn("_number", explode_block(times))
    remaining_blocks = (
        df.filter(times > block_size)
        .withColumn("_made", F.explode(F.sequence(block_size, times - 1, block_size)))
        .repartition(get_shuffle_partitions(df), "_made", *df.columns)
        .withColumn("_number", explode_block(times - F.col("_made")))
    )
    return first_block.select(
        *df.columns, (F.col("_number") > 1).alias("is_copy")
    ).unionByName(remaining_blocks.select(*df.columns, F.lit(True).alias("is_copy")))


def with_merge_action(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of `after` with its merge action. Both inputs must have one row per key.

    Adds `merge_action` ('inserted', 'updated' or 'unchanged') and `previous`, a struct of the
    non-key columns in `before` that is null for an inserted row.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    action = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(F.col("previous") == values, "unchanged")
        .otherwise("updated")
    )
    previous = before.select(*keys, values.alias("previous"))
    return after.join(previous, list(keys), "left").withColumn("merge_action", action)
