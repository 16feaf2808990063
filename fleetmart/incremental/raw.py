"""Raw staging tables that support incremental extraction, schema evolution and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.errors import SchemaError
from fleetmart.functions.logic import all_not_null
from fleetmart.functions.times import timestamp_ntz_lit
from fleetmart.operators.dedup import last_per_key
from fleetmart.operators.rows import no_rows, union_all
from fleetmart.sources.batch_tables import BatchTable, KeyedTable


class IncrementalExtract:
    """A raw table to which each run appends the source rows recorded since the previous run.

    The watermark tracks `recordedat`, not event time, so late-arriving rows are ingested once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.staged = BatchTable(spark, f"{folder}/rows", schema)
        self._marks = BatchTable(
            spark, f"{folder}/marks", StructType([schema["recordedat"]])
        )

    def run(self, source_df: DataFrame) -> int:
        """Stage new rows as the next batch and return its ID, starting at 1.

        The watermark is derived from the staged rows and written last. If a run fails before
        then, the next call completes it under the same batch ID.
        """
        last_batch_id = max(self._marks.batches(), default=0)
        watermark_df = self._marks.read_batch(last_batch_id)
        self.staged.append(self._unseen(source_df, watermark_df), last_batch_id + 1)
        timestamps_df = (
            self.staged.read_batch(last_batch_id + 1)
            .select("recordedat")
            .unionByName(watermark_df)
        )
        self._marks.append(
            timestamps_df.agg(F.max("recordedat").alias("recordedat")),
            last_batch_id + 1,
        )
        return last_batch_id + 1

    def _unseen(self, source_df: DataFrame, watermark_df: DataFrame) -> DataFrame:
        watermark_row = watermark_df.filter(all_not_null("recordedat")).first()
        if watermark_row is None:
            return source_df
        # A literal lets predicate pushdown skip old rows. Rows at the watermark are reread because
        # more may have been stored with the same timestamp since the last run.
        watermark = timestamp_ntz_lit(watermark_row.recordedat)
        is_at_watermark = F.col("recordedat") == watermark
        ingested_df = (
            self.staged.read().filter(is_at_watermark).select("src_seq").distinct()
        )
        return source_df.filter(F.col("recordedat") > watermark).unionByName(
            source_df.filter(is_at_watermark).join(ingested_df, "src_seq", "left_anti")
        )


class SchemaEvolvingTable(BatchTable):
    """A table whose batches may add columns, which read as null in older rows without a rewrite.

    Each batch is written with all columns known so far, so the latest batch defines the table
    schema and readers do not need to merge schemas across files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, raising `SchemaError` if it would change a column's type."""
        if self.has(batch_id):
            return
        if self.batches(after=batch_id):
            raise ValueError(f"Batch {batch_id} comes after a later one.")
        current_schema = self.schema()
        column_types = {field.name.lower(): field.dataType for field in current_schema}
        for field in df.schema:
            expected_type = column_types.get(field.name.lower(), field.dataType)
            if expected_type != field.dataType:
                raise SchemaError(
                    f"Batch {batch_id} would change column {field.name} "
                    f"from {expected_type.simpleString()} to {field.dataType.simpleString()}."
                )
        super().append(union_all([no_rows(self.spark, current_schema), df]), batch_id)


class UpsertTable:
    """A table that keeps the latest record per key, as determined by the highest `src_seq`.

    Batches may arrive in any order; an older version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        self._key = key
        self.current = KeyedTable(
            spark, f"{folder}/current", schema, [key], version=["src_seq"]
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", schema)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows with a non-null key and quarantine the rest."""
        has_key = all_not_null(self._key)
        latest_df = last_per_key(df.filter(has_key), [self._key], F.col("src_seq"))
        self.current.upsert(latest_df, batch_id)
        self.quarantine.append(df.filter(~has_key), batch_id)
