"""Read source tables as streams and write streams to sink tables."""

import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetmart.schemas import SOURCE_SCHEMAS
from fleetmart.sources import filesystem
from fleetmart.sources.batch_tables import BatchTable, KeyedTable
from fleetmart.sources.zones import Zone, table_path

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int = 1000,
    needs: Collection[str] = (),
) -> DataFrame:
    """Read a source table as a Parquet file stream.

    Uses the columns found by `Zone.read`, or all declared columns if no files exist yet.
    """
    try:
        columns = Zone(spark, folder, needs).read(table_name).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        columns = SOURCE_SCHEMAS[table_name].names
    schema = StructType([SOURCE_SCHEMAS[table_name][name] for name in columns])
    path = table_path(folder, table_name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = _GLOB_CHARACTER.sub(r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    # The default maxFileAge would skip new files with timestamps over a week behind the latest.
    return reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    ).parquet(path)


@dataclass(frozen=True)
class StreamingFeed:
    """A stream, the table that it keeps current, and the folder that holds both.

    After a stop, Spark delivers the unfinished batch again under the same number, and the tables
    store each number once. So no row is lost or doubled.
    """

    rows: DataFrame
    folder: str
    table: BatchTable | KeyedTable
    store: Callable[[DataFrame, int], None]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the checkpointed query, with a trigger such as `processingTime`."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self.store)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, stop the query, and return the sink table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()


def build_upsert_feed(
    updates_df: DataFrame, folder: str, keys: list[str]
) -> StreamingFeed:
    """Build a feed that upserts the updated rows of a streaming aggregation by `keys`."""
    table = KeyedTable(
        updates_df.sparkSession, f"{folder}/table", updates_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Evaluate the replayed batch anyway: Spark only commits aggregation state when it runs.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return StreamingFeed(updates_df, folder, table, upsert_batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    With Spark's default state store, unbounded state would exhaust the executor heap.
    """
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
