"""Storage zones (directories of Parquet tables) and the staging area built from them."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmart.schemas import required_columns
from fleetmart.session import map_tables_concurrently
from fleetmart.sources import filesystem
from fleetmart.sources.conform import conform_to_schema
from fleetmart.sources.reject_files import RejectFiles
from fleetmart.sources.scratch import resolve_work_dir


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under `base_dir`, whether it is one file or a multi-file dataset."""
    return f"{base_dir}/{name}.parquet"


@dataclass(frozen=True)
class Zone:
    """A directory with one Parquet dataset per table."""

    spark: SparkSession
    folder: str
    needs: Collection[str] = ()
    """Normally optional source columns that are required when reading from this zone."""

    def has(self, name: str) -> bool:
        """Return whether the table's path exists."""
        return filesystem.exists(self.spark, table_path(self.folder, name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a source table or, if `schema` is given, a table written by this library.

        Source tables keep the declared columns present in their files, cast to the declared types.
        If a required column or one in `needs` is missing, `SchemaError` names the table and column.
        """
        if schema is not None:
            return self.spark.read.schema(schema).parquet(table_path(self.folder, name))
        return conform_to_schema(
            self.read_as_stored(name), name, required_columns(name, self.needs)
        )

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several source tables."""
        return map_tables_concurrently(self.spark, names, self.read)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema stored in its files."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(table_path(self.folder, name))
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.write.mode("append").parquet(table_path(self.folder, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, needs: Collection[str] = ()
) -> list[DataFrame]:
    """Read source tables from `data_dir`, returned in the requested order. See `Zone.read`."""
    return list(Zone(spark, data_dir, needs).read_all(names).values())


class Staging:
    """The zones used to pass tables between the stages of a pipeline run.

    Defaults to a scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_work_dir(spark, folder)
        self.raw = Zone(spark, f"{self.folder}/raw")
        self.clean = Zone(spark, f"{self.folder}/clean")
        self.transformed = Zone(spark, f"{self.folder}/transformed")
        self.admitted = Zone(spark, f"{self.folder}/admitted")
        self.quarantine = Zone(spark, f"{self.folder}/quarantine")
        self.reports = Zone(spark, f"{self.folder}/reports")
        self.rejects = RejectFiles(spark, f"{self.folder}/rejects")
