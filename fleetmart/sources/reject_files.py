"""CSV reject files for manual review of fact rows whose foreign keys have no dimension match."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.operators.rows import union_all
from fleetmart.session import run_concurrently

FAILED_KEY = "failed_key"

# Preserve whitespace and line breaks, since these files are used to debug invalid keys.
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class RejectFiles:
    """A directory with one CSV dataset of rejected rows per fact table and foreign key."""

    spark: SparkSession
    folder: str

    def path(self, fact_name: str, key: str) -> str:
        """Return the reject dataset path for a fact table and foreign key."""
        return f"{self.folder}/{fact_name}_{key}_errors.csv"

    def write(
        self, fact_name: str, keys: Sequence[str], validated_df: DataFrame
    ) -> None:
        """Write the rejected rows in `validated_df` to one CSV dataset per `failed_key`.

        Each key's output is overwritten even if it has no rejects, so no stale rows remain.
        """

        def write_rejects(key: str) -> None:
            rejected_df = validated_df.filter(F.col(FAILED_KEY) == key).drop(FAILED_KEY)
            rejected_df.write.csv(
                self.path(fact_name, key), mode="overwrite", quoteAll=True, **_FORMAT
            )

        run_concurrently(self.spark, [partial(write_rejects, key) for key in keys])

    def read(
        self, fact_name: str, keys: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read a fact table's rejected rows, with `failed_key` as the first column."""

        def read_rejects(key: str) -> DataFrame:
            rejected_df = self.spark.read.csv(
                self.path(fact_name, key),
                schema,
                multiLine=True,
                mode="FAILFAST",
                **_FORMAT,
            )
            # Fact keys are never null, so restore the empty strings the CSV reader parsed as null.
            return rejected_df.fillna("").select(F.lit(key).alias(FAILED_KEY), "*")

        return union_all(read_rejects(key) for key in keys)
