"""The errors that stop a job."""

from collections.abc import Iterator
from contextlib import contextmanager


class FleetmartError(Exception):
    """Base class of every error that the library raises on purpose."""


class ConfigError(FleetmartError):
    """The description of a site, or a setting of the session, is missing something."""


class SchemaError(FleetmartError):
    """A table lacks a column, or holds one of another type than expected."""


class ConstraintError(FleetmartError):
    """Staged rows break a constraint of the warehouse."""


class TableError(FleetmartError):
    """Work on one table failed. The underlying error is chained as the cause."""

    def __init__(self, action: str, table: str, cause: Exception):
        super().__init__(f"Could not {action} table {table}: {cause}")
        self.action = action
        self.table = table


@contextmanager
def naming_table(action: str, table: str) -> Iterator[None]:
    """Raise any failure inside the block as a `TableError` that names the table."""
    try:
        yield
    except TableError:
        raise
    except Exception as error:
        raise TableError(action, table, error) from error
