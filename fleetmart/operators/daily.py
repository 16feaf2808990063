"""Daily time series. A key has at most one row per day, so the date range bounds its row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame, key: str, value_cols: Sequence[str], until: date | None = None
) -> DataFrame:
    """Return `key`, `timeid` and `value_cols` for each day from a key's first, zero-filling gaps.

    A key's series ends at its last row, or the day before `until`, which must be after all rows.
    """
    end = F.date_add("timeid", 1) if until is None else F.lit(until)
    next_day = F.coalesce(
        F.lead("timeid").over(Window.partitionBy(key).orderBy("timeid")), end
    )
    offset = F.col("_offset")
    return (
        df.withColumn("_missing", F.datediff(next_day, "timeid") - 1)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_missing")))
        .select(
            key,
            F.date_add("timeid", offset).alias("timeid"),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in value_cols
            ),
        )
    )
