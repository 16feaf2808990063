"""Helpers for adding computed columns to DataFrames with arbitrary column names."""

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Flush results after this much input text to bound the number of live Python objects in a task.
_OUTPUT_BATCH_BYTES = 1 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a prefix of any column name in `df`."""
    names = (f"_{base_name}{suffix}" for suffix in count())
    return next(
        name
        for name in names
        if not any(c.lower().startswith(name) for c in df.columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    columns = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(temp_col)


def transform_texts(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a `transform` that may filter rows and update `text`, preserving all other columns.

    Only `text` and `doc_id` (if present) are exposed, so added columns cannot overwrite the others.
    """
    input_cols = [
        name for name in documents.columns if name.lower() in ("doc_id", "text")
    ]
    result_df = transform(documents.select(F.struct("*").alias("_row"), *input_cols))
    return result_df.select(
        F.col("_row").withField("text", F.col("text")).alias("_row")
    ).select("_row.*")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def apply_text_udf(
    init_func: Callable[[], Callable], result_type: str, *inputs: Column | str
) -> Column:
    """Apply a Python function to the UTF-8 bytes of each text using an Arrow UDF.

    The first of `inputs` is the text column; nulls are passed as empty bytes. `init_func` is called
    once per task and returns the function, so models and caches are initialized only once. The UDF
    is marked nondeterministic solely to stop the optimizer from re-evaluating it for a filter.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_row = init_func()
        for batch in batches:
            results, pending_bytes = [], 0
            for row in zip(*batch.flatten(), strict=True):
                if pending_bytes >= _OUTPUT_BATCH_BYTES:
                    yield pa.array(results, arrow_type)
                    results, pending_bytes = [], 0
                text, *extra_args = (value.as_py() for value in row)
                results.append(process_row(text, *extra_args))
                pending_bytes += len(text)
            yield pa.array(results, arrow_type)

    arguments = F.struct(text_bytes(inputs[0]), *inputs[1:])
    return F.arrow_udf(apply, result_type).asNondeterministic()(arguments)


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
