"""Reference parser for delivered lookup files, built on Python's `csv` module."""

import csv
import io

from tests.rows import read_source_rows

_AIRCRAFT_COLUMNS = {
    "aircraft_reg_code": "lookup_key",
    "aircraft_model": "model",
    "manufacturer": "manufacturer",
}
_PERSONNEL_COLUMNS = {"reporteurid": "lookup_key", "airport": "airport"}
_CSV_LAYOUTS = {
    "aircraft": (",", _AIRCRAFT_COLUMNS),
    "personnel": (";", _PERSONNEL_COLUMNS),
}
_NULL_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
}
_NULL_VALUES |= {"-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "#N/A N/A"}


def parse_deliveries(data_dir: str) -> list[dict]:
    """Parse all valid lookup files in `data_dir` and return their records in delivery order."""
    records = []
    for file in read_source_rows(data_dir, "lookup_files"):
        delimiter, column_mapping = _CSV_LAYOUTS.get(file["lookupname"], (",", None))
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        header, *rows = [
            row for row in csv.reader(buffer, delimiter=delimiter) if row
        ] or [[]]
        if column_mapping and set(column_mapping) <= set(header):
            for record_no, row in enumerate(rows, 1):
                fields = zip(header, row, strict=False)
                values = {
                    column_mapping[k]: v
                    for k, v in fields
                    if k in column_mapping and v not in _NULL_VALUES
                }
                records.append({**file, "record_no": record_no, **values})
    return sorted(
        records, key=lambda r: (r["deliveredat"], r["filename"], r["record_no"])
    )
