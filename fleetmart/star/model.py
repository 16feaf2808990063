"""The six warehouse tables. Schemas, caps, key checks, audits and DDL all derive from these."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
NUMBER = IntegerType()
DATE = DateType()


@dataclass(frozen=True)
class Field:
    """A warehouse column and its constraints.

    `width` is the maximum number of characters or digits, and `parent` is the dimension whose `id`
    the column references. A relational database pads text to `width` unless it is `varying`.
    """

    name: str
    kind: DataType
    width: int | None = None
    required: bool = False
    parent: "StarTable | None" = None
    allowed: tuple[str, ...] = ()
    varying: bool = False

    @property
    def cap(self) -> int:
        """The maximum value that fits in `width` digits."""
        return 10**self.width - 1


@dataclass(frozen=True)
class StarTable:
    """A warehouse table: its primary key, then attributes (dimensions) or measures (facts)."""

    name: str
    key: tuple[Field, ...]
    attributes: tuple[Field, ...] = ()
    measures: tuple[Field, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (*self.key, *self.attributes, *self.measures)

    @property
    def key_names(self) -> list[str]:
        return [field.name for field in self.key]

    @property
    def measure_names(self) -> list[str]:
        return [field.name for field in self.measures]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def time_key(self) -> str:
        """The name of the foreign key to the day or month dimension."""
        return next(
            field.name for field in self.fields if field.parent in (DAYS, MONTHS)
        )

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((field.parent.depth + 1 for field in self.foreign_keys), default=0)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.kind) for field in self.fields]
        )

    @property
    def warehouse_name(self) -> str:
        return self.name.upper()

    @property
    def warehouse_schema(self) -> StructType:
        return StructType(
            [StructField(field.name.upper(), field.kind) for field in self.fields]
        )


AIRCRAFT = StarTable(
    "AircraftDimension",
    key=(Field("id", TEXT, 6),),
    attributes=(
        Field("model", TEXT, 100, required=True, varying=True),
        Field("manufacturer", TEXT, 100, required=True, varying=True),
    ),
)
MONTHS = StarTable(
    "Months",
    key=(Field("id", TEXT, 7),),
    attributes=(Field("y", NUMBER, 4, required=True),),
)
DAYS = StarTable(
    "TemporalDimension",
    key=(Field("id", DATE),),
    attributes=(Field("monthid", TEXT, 7, required=True, parent=MONTHS),),
)
PEOPLE = StarTable(
    "PeopleDimension",
    key=(Field("id", TEXT, 6),),
    attributes=(
        Field("airport", TEXT, 3),
        Field("role", TEXT, 1, required=True, allowed=("P", "M")),
    ),
)
UTILIZATION = StarTable(
    "AircraftUtilization",
    key=(
        Field("aircraftid", TEXT, 6, parent=AIRCRAFT),
        Field("timeid", DATE, parent=DAYS),
    ),
    measures=(
        Field("scheduledoutofservice", NUMBER, 2),
        Field("unscheduledoutofservice", NUMBER, 2),
        Field("flighthours", NUMBER, 2),
        Field("flightcycles", NUMBER, 2),
        Field("delays", NUMBER, 2),
        Field("delayedminutes", NUMBER, 3),
        Field("cancellations", NUMBER, 2),
    ),
)
REPORTING = StarTable(
    "LogBookReporting",
    key=(
        Field("aircraftid", TEXT, 6, parent=AIRCRAFT),
        Field("monthid", TEXT, 7, parent=MONTHS),
        Field("personid", TEXT, 6, parent=PEOPLE),
    ),
    measures=(Field("counter", NUMBER, 2, required=True),),
)

DIMENSIONS = (AIRCRAFT, MONTHS, DAYS, PEOPLE)
FACTS = (UTILIZATION, REPORTING)

# Parent tables are loaded before their children. Tables are cleared in reverse order.
LOAD_ORDER = (*DIMENSIONS, *FACTS)
