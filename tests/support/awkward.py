"""Generate fuzzed copies of the sample tables with malformed values and heavily skewed keys.

All values below are synthetic test data, and many are deliberately corrupt.
"""

import csv
import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casegraph.sources.feeds import FEED_COLUMNS, HEADERS
from casegraph.sources.schemas import TABLES

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t",
    "\x01x\x1f",
    "NULL",
    " NULL ",
    "null",
    "########",
    "0.00",
    "a,b",
    '"',
    'say "hi"',
    '""',
    "'",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "É é",
    "😀",
    "￮",
    "x|y",
    "|",
    "a-b",
    "a   b",
    "\xa0x",
    "${x}",
    "true",
    "TRUE",
    "Yes",
    "no",
    "0",
    "1",
    "x_",
    "X_ 7",
    "CustodyID",
    'long, "text" - ' * 900,
]
EDGE_CASES_BY_COLUMN = {
    "date|dob|birth|^dt_|bookdt|occ year": [
        "2/29/2016",
        "2/29/2017",
        "13/1/2017",
        "001/2/2017",
        "1/1/0000",
        "1/1/1500",
        "12/31/29",
        "1/1/30",
        "2/29/00",
        "01-JAN-30",
        "31-dec-29",
        "1-Mar-17",
        "31-Apr-17",
        "01-Sept-17",
        "2016-02-29",
        "2017-2-3",
        "0000-00-00",
        "2016/3/13",
        "2016/11/06",
        "20160229",
        "20170229",
        "2016029",
        "3/13/16 2:30",
        "11/6/16 01:30",
        "1/1/17 24:00",
        "12/31/29 23:59",
        "1/1/17 7:5",
        "1980-02-03 04:05:06",
        "1980-02-03 04:05:06.789",
        "1980-02-30 00:00:00",
        "1980-02-03 24:00:00",
        "1980-02-03 04:05:06 or so",
        "2016-03-13 02:30:00.000",
        "1980-02-03 04:05:06.",
    ],
    "time": [
        "2:30",
        "01:30",
        "24:00",
        "0:00",
        "9:5",
        "12:00:00 AM",
        "12:00:00 pm",
        "0:10:00 AM",
        "905",
        "2400",
        "5",
        "0",
    ],
    "name|officer$": [
        "DOE",
        "DOE,",
        ", JO",
        "DOE,J",
        "DOE, J",
        "doe,  jo  an b",
        "DOE JR., JO III B, X",
        "JR, I",
        "DOE,\tJO",
        "DOE Jr JO Sr.",
        "O'DOE, ÉLISE",
        "12A DOE, JO",
        "ENGINE4",
        "engine 4",
        "AT&T STORE",
        "FIREMAN",
        "ÉEMS",
        "123",
        "X_EMS",
        "UNKNOWN",
        "unknown, unknown",
        "A B C D",
        "DOE, JR, JO",
        "ASHCRAFT",
        "PFISTER",
        "Hwb",
        "A,B,C",
    ],
    "address|location|street|city": [
        "A ST/B ST",
        "/",
        "12",
        "12  MAIN  st",
        "12 VARIOUS ST",
        "1/2 ELM",
        "1 A [x] [y]",
        "[",
        "é,b,",
        "A|B|",
        "|B",
        "X\n( 1.5 , -2e1 )",
        "(1,2",
        "(1, NaN)",
        "(1e999, 2)",
        "(1,2)(3,4,5)",
        "(.5,+5.)",
    ],
    "height|weight|age$|year|liy|priority|itude|days|day of|temperature|npi|type$": [
        "+7",
        "-0",
        "007",
        "2.0",
        "-2.9",
        ".5",
        "5.",
        "1e2",
        "1E400",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1_0",
        "٣",
        "32767",
        "32768",
        "2147483647",
        "2147483648",
        "-2147483648.5",
        "12/31/2017",
        "/",
        "509.0",
        "-110",
        "40",
        "5'11'' - 180 LBS.",
        "12'1'' - 1 LBS.",
        "9" * 30,
    ],
    "charge|sex_race|casenum|pressure|related": [
        "A - B - C D",
        "A -  B",
        "A - B  C",
        "A - B C\nD",
        "MALE - WHITE - HISPANIC",
        "MALE -",
        "FEMALE  -  BLACK",
        "17-1 -AR-x",
        "-A",
        "1/2",
        "1200/80",
        ",,1, 1 ,",
    ],
}
SKEWED_COLUMNS = re.compile(
    "dis_id|officerid|mni_no|jail_id|subject_id|arrest_number|xref|custodyid|atn|case|court case #|image_id",
    re.IGNORECASE,
)
PROTECTED_COLUMNS = {
    "upsize_ts",
    "snapshot_at",
    "export_date",
    "entry_kind",
    "module_name",
}
EDGE_CASE_TIMESTAMPS = [
    datetime(2017, 10, 3),
    datetime(2017, 9, 2),
    datetime(2016, 3, 13, 2, 30),
    datetime(2017, 11, 5, 1, 30, 0, 5),
]
EDGE_CASE_PATHS = [
    "mugshots/.jpg",
    "mugshots/ . 7 .png",
    "mugshots/a b.c.gif",
    "mugshots/x.jpg.txt",
    "mugshots2/1.jpg",
]


def write_fuzzed_tables(sample_dir: Path, output_dir: Path, seed: int) -> None:
    fuzzers = {
        "export_records": _fuzz_records,
        "catalog_entries": _fuzz_catalog,
        "photo_files": _fuzz_files,
    }
    for name in TABLES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = fuzzers.get(name, _fuzz_rows)(table.to_pylist(), f"{seed}:{name}")
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _fuzz_text(text, column, rng):
    column_cases = [
        value
        for pattern, values in EDGE_CASES_BY_COLUMN.items()
        if re.search(pattern, column.lower())
        for value in values
    ]
    return rng.choice(
        rng.choice(
            [
                column_cases or EDGE_CASE_STRINGS,
                column_cases or [text],
                EDGE_CASE_STRINGS,
                [f"\t {text} ", text.swapcase()],
            ]
        )
    )


def _fuzz_row(row, all_rows, protected_columns, rng):
    fuzzed_row = dict(row)
    for column, value in row.items():
        draw = rng.random()
        if column in protected_columns:
            continue
        if SKEWED_COLUMNS.fullmatch(column) and draw > 2 / 3:
            fuzzed_row[column] = next(
                other[column] for other in all_rows if other[column]
            )
        elif draw < 0.03:
            fuzzed_row[column] = None
        elif draw < 0.08:
            fuzzed_row[column] = rng.choice(all_rows)[
                "dis_id" if column == "parentdis_id" else column
            ]
        elif draw < 0.25 and isinstance(value, str):
            fuzzed_row[column] = _fuzz_text(value, column, rng)
        elif draw < 0.12 and isinstance(value, datetime):
            fuzzed_row[column] = rng.choice(EDGE_CASE_TIMESTAMPS)
    return fuzzed_row


def _fuzz_rows(rows, seed):
    """Fuzz rows, seeding by key and version so that duplicates of a row version remain duplicates."""
    key_column = next(iter(rows[0]))
    return [
        _fuzz_row(
            row,
            rows,
            {key_column, *PROTECTED_COLUMNS},
            random.Random(f"{seed}:{row[key_column]}:{row.get('upsize_ts')}"),
        )
        for row in rows
    ]


def _fuzz_records(records, seed):
    rng = random.Random(seed)
    for feed, columns in FEED_COLUMNS.items():
        feed_records = [
            record
            for record in records
            if record["feed"] == feed and record["line_no"] > 1
        ]
        parsed_records = [
            (record, next(csv.reader([record["record_text"]]), []))
            for record in feed_records
        ]
        record_row_pairs = [
            (record, dict(zip(columns, cells)))
            for record, cells in parsed_records
            if len(cells) == len(columns)
        ]
        feed_rows = [row for _, row in record_row_pairs]
        for record, row in record_row_pairs:
            text = ",".join(
                _format_csv_cell(cell or "", rng)
                for cell in _fuzz_row(row, feed_rows, (), rng).values()
            )
            malformed_lines = [
                f'{text}"',
                f'"a"b{text}',
                f"{text}\n",
                f"{text},",
                " \t",
                HEADERS[feed],
                "," * (len(columns) - 1),
            ]
            record["record_text"] = (
                rng.choice(malformed_lines) if rng.random() < 0.05 else text
            )
    for record in rng.sample(records, 30):
        record.update(
            rng.choice(
                [
                    {"line_no": 0},
                    {"line_no": 1},
                    {"feed": "unlisted"},
                    {"file_name": "a/b c%.csv"},
                ]
            )
        )
    return records


def _format_csv_cell(text, rng):
    return (
        '"' + text.replace('"', '""') + '"'
        if re.search('[",\r\n]', text) or rng.random() < 0.05
        else text
    )


def _fuzz_catalog(entries, seed):
    rng = random.Random(seed)

    def fuzz_value(value):
        if rng.random() < 0.01:
            return rng.choice([None, " "]) if isinstance(value, str) else None
        if isinstance(value, list):
            return [fuzz_value(item) for item in value + value[: rng.random() < 0.05]]
        if isinstance(value, dict):
            return {name: fuzz_value(item) for name, item in value.items()}
        return (
            f" {value.upper()}\t"
            if isinstance(value, str) and rng.random() < 0.1
            else value
        )

    duplicates = [
        {**entry, "entry_id": -entry["entry_id"]} for entry in rng.sample(entries, 100)
    ]
    protected_columns = {"entry_id", *PROTECTED_COLUMNS}
    return [
        {
            name: value if name in protected_columns else fuzz_value(value)
            for name, value in entry.items()
        }
        for entry in entries + duplicates
    ]


def _fuzz_files(files, seed):
    rng = random.Random(seed)
    edge_case_files = [{**files[0], "file_path": path} for path in EDGE_CASE_PATHS]
    return [
        {
            **file,
            "file_bytes": rng.choice([file["file_bytes"]] * 4 + [b"", b"\xff" * 99]),
        }
        for file in files + edge_case_files
    ]
