"""Detection of hot keys, which have too many rows for one task.

Detection uses a bounded sample. It only affects how work is partitioned: results never depend on
which keys are classified as hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetmart.operators.rows import get_shuffle_partitions

# Session config: the row count below which splitting a key costs more than it saves.
MIN_HOT_ROWS_SETTING = "spark.fleetmart.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

# Session config: the approximate row count that makes a key hot, even with few shuffle partitions.
MAX_UNSPLIT_ROWS_SETTING = "spark.fleetmart.maxWholeKeyRows"
_DEFAULT_MAX_UNSPLIT_ROWS = 4_000_000

MAX_SAMPLES = 200_000

# A key is hot if it has at least half as many rows as an average shuffle partition.
_SAMPLES_PER_TASK = 32
_SAMPLES_PER_HOT_KEY = 16


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A key whose hash collides with a hot key's is also treated as hot."""
    return F.xxhash64(*keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> list[Row]:
    """Return the `key_hash` of each hot key, with any `extra_aggs` computed over its sampled rows.

    The sample is capped at about `MAX_SAMPLES` rows. `df` is read twice and should be materialized.
    """
    row_count = df.count()

    def get_sample_size(config_key: str, default: int) -> int:
        row_threshold = int(df.sparkSession.conf.get(config_key, str(default)))
        return (
            _SAMPLES_PER_HOT_KEY * row_count // max(row_threshold, _SAMPLES_PER_HOT_KEY)
        )

    target = max(
        _SAMPLES_PER_TASK * get_shuffle_partitions(df),
        get_sample_size(MAX_UNSPLIT_ROWS_SETTING, _DEFAULT_MAX_UNSPLIT_ROWS),
    )
    samples = min(
        target,
        get_sample_size(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS),
        MAX_SAMPLES,
    )
    if samples < _SAMPLES_PER_HOT_KEY:
        return []
    return (
        df.sample(fraction=samples / row_count, seed=0)
        .groupBy(key_hash(keys).alias("key_hash"))
        .agg(F.count("*").alias("samples"), *extra_aggs)
        .filter(F.col("samples") >= _SAMPLES_PER_HOT_KEY)
        .collect()
    )
