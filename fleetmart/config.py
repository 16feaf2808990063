"""Load site configuration from a TOML file. See `examples/site.toml` for all settings."""

import os
import re
import tomllib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType

from fleetmart.errors import ConfigError
from fleetmart.plans.etl import Site
from fleetmart.plans.warehouses import DatabaseWarehouse, ParquetWarehouse, Warehouse
from fleetmart.schemas import SOURCE_SCHEMAS, required_columns
from fleetmart.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from fleetmart.sources.origins import (
    Origin,
    ParquetOrigin,
    QueryOrigin,
    csv_origin,
    folder_origins,
)
from fleetmart.sources.zones import Staging

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_site(spark: SparkSession, path: str) -> Site:
    """Build a `Site` from a local TOML file, expanding `${NAME}` environment variables."""
    try:
        with open(path, "rb") as file:
            config = _expand_env_vars(tomllib.load(file))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"Could not read {path}: {error}") from error
    try:
        databases = {
            name: Database(**spec) for name, spec in config.get("databases", {}).items()
        }
        source_dir = config.get("source_folder")
        origins = folder_origins(spark, source_dir) if source_dir else {}
        for table, spec in config.get("sources", {}).items():
            origins[table] = _build_origin(table, spec, databases)
        warehouse = _build_warehouse(spark, config["warehouse"], databases)
        return Site(origins, Staging(spark, config["staging"]), warehouse)
    except KeyError as missing_key:
        raise ConfigError(f"{path} does not define {missing_key}.") from None


def _build_origin(
    table: str, spec: Mapping, databases: Mapping[str, Database]
) -> Origin:
    if table not in SOURCE_SCHEMAS:
        raise ConfigError(
            f"{table} is not one of the source tables {', '.join(SOURCE_SCHEMAS)}."
        )
    if "parquet" in spec:
        return ParquetOrigin(spec["parquet"])
    if "csv" in spec:
        return csv_origin(
            table, spec["csv"], spec.get("delimiter"), spec.get("multi_line", True)
        )
    query = spec.get("query", f"SELECT * FROM {table}")
    partition_col = spec.get(
        "split_by", None if "query" in spec else _get_default_partition_column(table)
    )
    return QueryOrigin(databases[spec["database"]], query, partition_col)


def _get_default_partition_column(table: str) -> str:
    """Return the first required non-string column, falling back to the first required column."""
    required_fields = [SOURCE_SCHEMAS[table][name] for name in required_columns(table)]
    return min(required_fields, key=lambda field: field.dataType == StringType()).name


def _build_warehouse(
    spark: SparkSession, spec: Mapping, databases: Mapping[str, Database]
) -> Warehouse:
    if "folder" in spec:
        return ParquetWarehouse(spark, spec["folder"])
    batch_size = spec.get("batch_size", DEFAULT_BATCH_SIZE)
    return DatabaseWarehouse(spark, databases[spec["database"]], batch_size)


def _expand_env_vars(value: object) -> object:
    """Expand environment variables after TOML parsing, so passwords can contain any character."""
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(variable: re.Match) -> str:
    if variable[1] not in os.environ:
        raise ConfigError(f"The environment variable {variable[1]} is not set.")
    return os.environ[variable[1]]
