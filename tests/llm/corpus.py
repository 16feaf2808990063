"""Small test corpora. All text in this package is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "note",
    "block",
    "chunk",
    "count",
    "label",
    "node",
    "_row",
    "_fields0",
    "_hits0",
    "_removed0",
    "_possible0",
    "_possible1_bits",
    "_key0",
    "_original0",
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "\x00",
    "one",
    "😀 İ ß \xa0\u2028\x1c\x85 x",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, adding `CONFLICTING_COLUMN_NAMES` if `clashing`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns))


def assert_other_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the `CONFLICTING_COLUMN_NAMES` columns are present and unchanged."""
    table = result_df.toArrow()
    assert len(table) > 0
    for name in CONFLICTING_COLUMN_NAMES:
        assert set(table[name].to_pylist()) == {name}


def generate_random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Sample `num_words` synthetic words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]
