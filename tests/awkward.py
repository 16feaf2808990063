"""Generate small random source tables covering the edge cases their schemas allow.

All values are synthetic, including the malformed IDs and files. Timestamps are coarse-grained so
that ties and boundary values are common, and cluster around month ends, job cutoffs and a DST
transition. A third of the rows share one aircraft, and some rows are heavily duplicated.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from fleetmart import schemas

_DAYS = [
    datetime(*start_date) + timedelta(days=offset)
    for start_date in [
        (2023, 11, 29),
        (2023, 12, 30),
        (2024, 1, 30),
        (2024, 2, 28),
        (2024, 3, 9),
    ]
    for offset in range(3)
]
_FLEET = ["QQ-TBA"] * 5 + ["XY-AAA", "XY-AAB", "XY-AAC", "XY-AAD", "XY-AAE", "XY-AAF"]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "xy-aaa",
    " XY-AAA",
    "XY-AA ",
    "XY–AAA",
    'X"Y,\\',
    "X\r\nY",
    "NULL",
    "\U0001f6eb",
    "Ｘ",
]
_AIRPORTS = ["BCN", "BCN", "BCN", "CDG", "CDG", "LIS", "OSL", "RIX"]
_KINDS = [
    "Maintenance",
    "Revision",
    "Delay",
    "AircraftOnGround",
    "Safety",
    "Safety",
    "delay",
]
_PEOPLE = (
    ["000900"] * 6
    + [f"{number:06d}" for number in range(14)]
    + ["42", "42 ", "EXT-00042"]
)
_MODELS = ["V220", "V220", "V220", "0940", 'T5 "Skarv"', "a,b\nc", "W" * 101, "", "NA"]
_MANUFACTURERS = ["Velmora", "Velmora", "Velmora", "Tørvane", "UNK"]
_HOUR = 3600
_DURATIONS = [
    -_HOUR,
    0,
    1,
    *(h * _HOUR + s for h in (1, 3, 24, 31 * 24) for s in (-1, 0, 0, 1)),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    flights = generator.operational(generator.flight, 900)
    return {
        schemas.FLIGHTS: flights,
        schemas.MAINTENANCE: generator.operational(generator.event, 250),
        schemas.SLOTS: generator.plain(generator.slot, 700),
        schemas.LOGBOOK: generator.operational(generator.report, 500),
        schemas.INTERRUPTIONS: generator.operational(
            lambda: generator.interruption(flights), 200
        ),
        schemas.WORK_PACKAGES: generator.operational(generator.work_package, 60),
        schemas.WORK_ORDERS: generator.operational(generator.work_order, 300),
        schemas.ATTACHMENTS: generator.operational(generator.attachment, 80),
        schemas.AIRCRAFT_LOOKUP: generator.plain(generator.listed_aircraft, 9),
        schemas.PERSONNEL_LOOKUP: generator.plain(generator.listed_person, 18),
        schemas.LOOKUP_FILES: [
            generator.lookup_file(file_index) for file_index in range(40)
        ],
        schemas.SERVICE_PERIODS: generator.plain(generator.service_period, 6),
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._periods = []

    def plain(self, make_row, num_rows: int) -> list[dict]:
        return self._with_copies(
            [self._with_nulls(make_row()) for _ in range(num_rows)]
        )

    def operational(self, make_row, num_rows: int) -> list[dict]:
        rows = []
        for src_seq in self.sample(range(-num_rows, 10 * num_rows), num_rows):
            row = self._with_nulls(make_row())
            recorded_at = row.get("recordedat") or self.time()
            rows.append({**row, "src_seq": src_seq, "recordedat": recorded_at})
        return self._with_copies(rows)

    def time(self) -> datetime:
        return self.choice(_DAYS) + timedelta(
            minutes=30 * max(0, self.randrange(-4, 48))
        )

    def minutes(self, *choices: float) -> timedelta:
        return timedelta(
            minutes=self.choice(choices), microseconds=self.choice([0] * 9 + [1])
        )

    def text(self, typical_values: list[str]) -> str:
        return self.choice(
            _EDGE_CASE_STRINGS if self.random() < 0.05 else typical_values
        )

    def flight(self) -> dict:
        aircraft = self.text(_FLEET)
        scheduled_departure = self.time()
        origin = self.choice(_AIRPORTS)
        destination = self.choice(_AIRPORTS)
        scheduled_arrival = scheduled_departure + self.minutes(
            *[45, 60, 75, 90, 150] * 4, -30, 0, 1440, 1441
        )
        actual_departure = scheduled_departure + self.minutes(
            0, 0, 0.5, 1.5, 15, 16, 30, 60, 60, 90, -20, 999.25, -1200
        )
        flight_id = f"{scheduled_departure:%d%m%y}-{origin}-{destination}-{self.randrange(40):04d}-XY-AAA"
        self._periods.append((aircraft, scheduled_departure, scheduled_arrival))
        return {
            "flightid": self.text([self._garbled(flight_id, chance=0.08)]),
            "aircraftregistration": aircraft,
            "scheduleddeparture": scheduled_departure,
            "scheduledarrival": scheduled_arrival,
            "departureairport": self.text([origin]),
            "arrivalairport": self.text([destination]),
            "actualdeparture": actual_departure,
            "actualarrival": actual_departure
            + self.minutes(*[30, 60, 90, 150] * 5, 0, -45, -7000, 6100),
            "cancelled": self.random() < 0.1,
            "delaycode": self.choice([None] * 5 + ["41", "71", "93", ""]),
        }

    def event(self) -> dict:
        aircraft = self.text([*_FLEET, "ZZ-ZZZ", ' Z"\r\n\\', "ZZ-LOG"])
        start = self.time()
        duration = self.choice(_DURATIONS)
        self._periods.append((aircraft, start, start + timedelta(seconds=duration)))
        is_future_event = self.random() < 0.04
        return {
            "maintenanceid": self.text([f"M{self.randrange(900)}"]),
            "aircraftregistration": aircraft,
            "starttime": start + timedelta(days=70 if is_future_event else 0),
            "duration": None if is_future_event else duration,
            "kind": self.choice(_KINDS),
            "airport": self.text(_AIRPORTS),
            "mel": self.text([None, None, "A", "B", "C", "D"]),
        }

    def slot(self) -> dict:
        columns = schemas.SOURCE_SCHEMAS[schemas.SLOTS].names
        return dict(zip(columns, self.choice(self._periods), strict=True))

    def report(self) -> dict:
        aircraft = self.text([*_FLEET, "ZZ-LOG"])
        return {
            "workorderid": self.randrange(600),
            "aircraftregistration": aircraft,
            "reporteurclass": self.text(["PIREP", "PIREP", "PIREP", "MAREP"]),
            "reporteurid": self.text(_PEOPLE),
            "reportingdate": self.time().date(),
            "recordedat": _DAYS[-1] if aircraft == "ZZ-LOG" else None,
        }

    def interruption(self, flights: list[dict]) -> dict:
        flight = self.choice(flights)
        return {
            "flightid": self._garbled(flight["flightid"], chance=0.3),
            "departure": self.choice(
                [flight["scheduleddeparture"]] * 3 + [self.time()]
            ),
            "delaycode": self.choice([None, "41"]),
            "recordedat": flight["recordedat"] + self.minutes(0, 60, -2880, 2880, 9000),
        }

    def work_package(self) -> dict:
        return {
            "workpackageid": self.randrange(50),
            "executiondate": self.time().date(),
            "executionplace": self.text(_AIRPORTS),
        }

    def work_order(self) -> dict:
        return {
            "workorderid": self.randrange(600),
            "workpackageid": self.randrange(-5, 60),
            "aircraftregistration": self.text(_FLEET),
            "executiondate": self.time().date(),
        }

    def attachment(self) -> dict:
        name = self.choice(
            ["scan", "Scan", "scan ", "café", "cafe\u0301", "deep/" * 900]
        )
        return {
            "file": self.text([f"{name}{self.randrange(8)}"]),
            "maintenanceid": f"M{self.randrange(900)}",
            "sizebytes": self.randrange(2**40),
        }

    def listed_aircraft(self) -> dict:
        return {
            "aircraft_reg_code": self.text(_FLEET),
            "manufacturer_serial_number": f"SN/{self.randrange(99)}",
            "aircraft_model": self.choice(_MODELS),
            "manufacturer": self.choice(_MANUFACTURERS),
        }

    def listed_person(self) -> dict:
        return {
            "reporteurid": self.text(_PEOPLE),
            "airport": self.text([*_AIRPORTS, "B;CN"]),
        }

    def service_period(self) -> dict:
        entry_date, retirement_date = (self.choice(_DAYS).date() for _ in range(2))
        aircraft = self.text(_FLEET)
        return {
            "aircraftregistration": aircraft,
            "entrydate": entry_date,
            "retirementdate": retirement_date,
        }

    def lookup_file(self, file_index: int) -> dict:
        lookup_name, delimiter, make_row = self.choice(
            [
                ("aircraft", ",", self.listed_aircraft),
                ("personnel", ";", self.listed_person),
            ]
        )
        header = [*make_row(), "remark"]
        self.shuffle(header)
        header = header[self.choice([0, 0, 0, 0, 1]) :]
        buffer = io.StringIO()
        line_terminator = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, delimiter=delimiter, lineterminator=line_terminator, quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            row = {**make_row(), "remark": self.choice(_EDGE_CASE_STRINGS)}
            fields = [*(row[name] for name in header), "surplus"]
            writer.writerow(
                fields[: self.choice([0, 1, len(fields), *[len(header)] * 7])]
            )
        content = (
            self.choice(["", "", "\ufeff", line_terminator, "\ufeff\n"])
            + buffer.getvalue()
        )
        return {
            "filename": f"{self.choice('aB')}{file_index}.csv",
            "lookupname": self.choice([lookup_name] * 12 + ["engines"]),
            "deliveredat": self.choice(_DAYS),
            "content": content.removesuffix(self.choice(["", line_terminator])),
        }

    def _garbled(self, text: str | None, chance: float) -> str | None:
        if not text or self.random() >= chance:
            return text
        index = self.randrange(len(text))
        prefix = text[:index]
        suffix = text[index + 1 :]
        char = self.choice("019A-éı٣")
        return self.choice(
            [
                *[prefix + suffix, prefix + char + suffix, prefix + char + text[index:]]
                * 2,
                f" {text.lower()} ",
                text + "\n",
                self.choice(["310224", "290200", "010169", "010168", "+10124"])
                + text[6:],
                text[:10],
                text * 200,
            ]
        )

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.03 else value for name, value in row.items()
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 15)
            + [self.choice(rows)] * (len(rows) // 4)
        )
        self.shuffle(rows)
        return rows
