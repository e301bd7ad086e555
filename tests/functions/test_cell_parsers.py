"""Table-driven tests for the column functions. All names, numbers and addresses are synthetic."""

import base64
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from casegraph.functions import (
    addresses,
    codes,
    dates,
    descriptions,
    identifiers,
    names,
    numbers,
    phonetics,
    text,
)
from casegraph.functions.datatypes import cast_cell, cast_stored_value
from tests.support.tables import evaluate_column_function

GUID = "1D314D6D-5265-4D60-A42A-0000000000FD"


def make_utc_parser(datetime_format, zone):
    return lambda cell: dates.format_utc_timestamp(
        dates.parse_timestamp(cell, datetime_format, zone=zone)
    )


def name_and_suffixes(cell):
    name, suffixes = names.split_name_suffixes(cell)
    return *name, suffixes


EXAMPLES = {
    "trim": (
        text.trim,
        {"\x00\t a b\r\n": "a b", " ": "", "\u00a0a": "\u00a0a", None: None},
    ),
    "clean": (text.clean, {" a ": "a", "\t": None, "": None}),
    "words": (text.words, {" a  b\tc ": ["a", "b\tc"], "": []}),
    "placeholders": (
        lambda cell: text.nullify_placeholders(
            cell, exactly=["0.00", "-   -"], holding=["#"]
        ),
        {"0.00 ": None, "  -   -": None, "##/##": None, "0.001": "0.001"},
    ),
    "base64": (
        text.base64_text,
        {"é" * 100: base64.b64encode("é".encode() * 100).decode(), "": ""},
    ),
    "whole_number": (
        numbers.whole_number,
        {" +7": 7, "007": 7, "2.0": None, "2147483648": None, "٣": None},
    ),
    "decimal_number": (
        numbers.decimal_number,
        {
            "-1.5e2": -150.0,
            ".5": 0.5,
            "NaN": None,
            "Infinity": None,
            "1e999": None,
            "1d": None,
            "98,6": None,
        },
    ),
    "truncated_int": (
        numbers.truncated_int,
        {"2.7": 2, "-2.7": -2, "2147483647.5": 2147483647, "3e9": None, "x": None},
    ),
    "year_number": (
        numbers.year_number,
        {"01/02/1999": 1999, "2005.0": 2005, "DOB 1990": None},
    ),
    "us_date": (
        dates.us_date,
        {
            "3/4/2010": date(2010, 3, 4),
            " 03/04/2010": date(2010, 3, 4),
            "2/29/2017": None,
            "3/4/10": None,
            "1/1/0000": None,
        },
    ),
    "short_us_date": (
        dates.short_us_date,
        {
            "12/31/29": date(2029, 12, 31),
            "1/1/30": date(1930, 1, 1),
            "2/29/00": date(2000, 2, 29),
            "########": None,
        },
    ),
    "other_century": (
        lambda cell: dates.parse_date(cell, "M/d/yy", first_year=1918),
        {"1/1/18": date(1918, 1, 1), "12/31/17": date(2017, 12, 31)},
    ),
    "several_layouts": (
        lambda cell: dates.parse_date(cell, "yyyyMMdd", "d-MMM-yy"),
        {
            "20100304": date(2010, 3, 4),
            "04-mAR-10": date(2010, 3, 4),
            "4-Sept-10": None,
        },
    ),
    "clock_changes": (
        make_utc_parser("yyyy/M/d H:mm", "America/New_York"),
        {
            "2016/3/13 2:30": "2016-03-13 07:30:00",
            "2016/11/6 1:30": "2016-11-06 05:30:00",
            "2016/1/1 24:00": None,
        },
    ),
    "fixed_offset": (
        make_utc_parser("M/d/yy h:mm:ss a", "-06:00"),
        {
            "3/12/16 8:30:00 pm": "2016-03-13 02:30:00",
            "7/4/55 12:00:00 AM": "1955-07-04 06:00:00",
            "7/4/55": None,
        },
    ),
    "quoted_layout_text": (
        make_utc_parser("yyyy-MM-dd'T'HH:mm", "UTC"),
        {"2017-01-02T10:00": "2017-01-02 10:00:00"},
    ),
    "database_date": (
        dates.database_date,
        {
            "1996-06-08 00:00:00.0": date(1996, 6, 8),
            "1996-06-08": None,
            "1980-02-30 00:00:00": None,
        },
    ),
    "leading_timestamp": (
        dates.leading_timestamp,
        {"2017-01-02 03:04:05 or so": datetime(2017, 1, 2, 3, 4, 5), "abc": None},
    ),
    "printing": (
        lambda cell: tuple(
            formatter(dates.leading_timestamp(cell))
            for formatter in (dates.iso_text, dates.time_text, dates.weekday_name)
        ),
        {"2016-03-13 02:30:00": ("2016-03-13T02:30:00", "02:30:00", "SUNDAY")},
    ),
    "military_time": (
        dates.military_time,
        {"905": "09:05", "0": "00:00", "2400": None, "960": None, "12345": None},
    ),
    "partial_moment": (
        lambda cell: dates.partial_moment(
            dates.us_date(text.piece(cell, "@", 1)),
            dates.military_time(text.piece(cell, "@", 2)),
        ),
        {
            "3/4/2010@905": "2010-03-04T09:05:00.000",
            "3/4/2010@": "2010-03-04",
            "@905": "09:05:00.000",
            "@": None,
        },
    ),
    "default_time": (
        lambda cell: dates.concat_date_time(lit("1/2"), cell, "12:00"),
        {" ": "1/2 12:00", "7:05": "1/2 7:05"},
    ),
    "is_organisation": (
        names.is_organisation,
        {
            "engine 4": True,
            "AT&T STORE": True,
            "ENGINE4": False,
            "FIREMAN": False,
            "ÉEMS": False,
            None: False,
        },
    ),
    "organisation_name": (
        names.organisation_name,
        {" ELM CITY FIRE": "ELM CITY FIRE", "DOE, JOHN": None},
    ),
    "spaced_upper": (names.spaced_upper, {"doe,élise": "DOE, ÉLISE"}),
    "surname_first": (
        names.split_surname_first,
        {
            "DOE, JOHN Q R": ("JOHN", ["Q", "R"], "DOE"),
            "DOE": (None, [], "DOE"),
            "DOE,J": ("J", [], "DOE"),
        },
    ),
    "surname_first_without_slips": (
        lambda cell: names.split_surname_first(cell, min_length=2).given,
        {"DOE,J": None, "DOE,JO": "JO"},
    ),
    "given_first": (
        names.split_given_first,
        {"JOHN Q DOE": ("JOHN", ["Q"], "DOE"), "DOE": ("DOE", [], "DOE")},
    ),
    "either_order": (
        names.split_either_order,
        {
            "12 VAN DOE, JOHN Q": ("JOHN", ["Q"], "VAN DOE"),
            "JOHN A B DOE": ("JOHN", ["A", "B"], "DOE"),
            "ENGINE4": (None, None, None),
            "123": (None, [], None),
        },
    ),
    "first_comma": (
        names.split_at_first_comma,
        {"DOE, JOHN Q, X": ("JOHN Q", [], "DOE"), "DOE": (None, [], "DOE")},
    ),
    "last_comma": (
        names.split_at_last_comma,
        {"DOE, JR,\tJOHN": ("JOHN", [], "DOE, JR"), "DOE,JOHN": (None, [], None)},
    ),
    "suffixed_surname": (
        names.split_with_suffixed_surname,
        {
            "DOE, JOHN SR. Q": ("JOHN", ["Q"], "DOE Sr"),
            "DOE, Jrue": ("Jrue", [], "DOE"),
            "Jr": (None, [], "Jr"),
        },
    ),
    "suffixes": (
        name_and_suffixes,
        {
            "SMITH JR., JOHN III A": ("JOHN", ["A"], "SMITH", ["III", "JR."]),
            "DOE, IAN VI": ("IAN", [], "DOE", ["VI"]),
            "DOE, V": ("V", [], "DOE", []),
            "DOE JR": (None, None, None, []),
        },
    ),
    "street_parts": (
        addresses.street_parts,
        {
            "123 MAIN ST": ("123", "MAIN ST", "ST"),
            "1 A ST/B ST": (None, "1 A ST/B ST", None),
            "9 VARIOUS": ("9", "9 VARIOUS", None),
        },
    ),
    "standard_address": (
        lambda cell: addresses.standard_address(
            cell, *map(lit, (None, "ELM CITY", "ZA", "00901"))
        )[:3],
        {
            "12 main st": ("12MAINST,ELMCITY,ZA00901", "12 MAIN ST", None),
            "a/B": (",ELMCITY,ZA00901a&B", None, "a & B"),
        },
    ),
    "address_line": (
        lambda cell: addresses.address_line("%s, %s", cell, lit(" ")),
        {"1 A ST ": "1 A ST, null", "": None},
    ),
    "address_pair": (
        addresses.address_pair,
        {"1 A | 2 B": ("1 A", "2 B"), "A|B|": ("A", "B|"), "|B": (None, None)},
    ),
    "coordinates": (
        addresses.trailing_coordinates,
        {
            "1 A\nELM\n(40.7, -111.8)": (40.7, -111.8),
            "(1, 2) x": None,
            "(1e999, 2)": None,
        },
    ),
    "decode": (
        lambda cell: codes.decode(cell, {"2": "Suspect"}, default=""),
        {"2": "Suspect", "42": "", None: None},
    ),
    "flag": (codes.flag, {" Yes": True, "0": False, "maybe": None}),
    "says_true": (codes.says_true, {"TRUE": True, "yes": False, " ": None}),
    "guid": (identifiers.guid, {GUID: GUID.lower(), GUID[1:]: None}),
    "phone_number": (
        identifiers.phone_number,
        {"(319) 555-0100": "3195550100", "(   )   -": None},
    ),
    "badge_number": (
        identifiers.badge_number,
        {"123A DOE, JOHN": "123A", "DOE 1": None},
    ),
    "employee": (
        lambda cell: (
            identifiers.normalize_employee_id(cell),
            identifiers.is_active_employee(cell),
        ),
        {
            "X_ 123": ("123", False),
            "123": ("123", True),
            "x_": (None, False),
            "": (None, None),
        },
    ),
    "case_root": (
        identifiers.case_root,
        {"17-1234-AR": "17-1234", "17-1234": "17-1234", "-A": None},
    ),
    "file_stem": (
        identifiers.file_stem,
        {"a.b/7.side.jpg": "7", "a/ . 7 .png": "7", "a/.jpg": "jpg"},
    ),
    "base64_id": (
        lambda cell: identifiers.base64_id(cell, lit("M"), lit("1/1/80")),
        {"A ": "QQ==|TQ==|MS8xLzgw", " ": None},
    ),
    "partial_id": (
        lambda cell: identifiers.partial_id("|", cell, lit(""), missing="null"),
        {"a": "a|null", None: None},
    ),
    "height_inches": (
        descriptions.height_inches,
        {"509": 69, "509.0": 69, "72": 72, "5'9": None},
    ),
    "height_and_weight": (
        descriptions.height_and_weight,
        {"5'11'' - 180 LBS.": (71, 180), "5'11''": (None, None)},
    ),
    "sex_and_race": (
        descriptions.sex_and_race,
        {"MALE - WHITE": ("MALE", "WHITE"), "MALE -": (None, None)},
    ),
    "statute": (
        descriptions.statute_and_qualifier,
        {
            "A - 265/13A ASSAULT": ("265/13A", "ASSAULT"),
            "A - 1 B C": ("1 B", "C"),
            "a - b " * 20_000 + "\nc": (None, None),
        },
    ),
    "metaphone": (
        phonetics.metaphone,
        {
            **dict.fromkeys(["KNIGHT", "NIGHT", "NITE"], "NT"),
            **dict.fromkeys(["PHILLIPS", "FILIPS"], "FLPS"),
            **dict.fromkeys(["CATHERINE", "KATHRYN"], "K0RN"),
            **{
                "WRIGHT": "RT",
                "WHITE": "WT",
                "SCHMIDT": "SKMTT",
                "XAVIER": "SFR",
                "HODGE": "HJ",
                "LAMB": "LM",
            },
            **{
                "MITCHELL": "MXL",
                "MARCIA": "MRX",
                "ALEX": "ALKS",
                "JACK": "JK",
                "CECIL": "SSL",
            },
        },
    ),
    "without_accents": (phonetics.without_accents, {"Zoë Muñoz": "ZOE MUNOZ"}),
    "int16": (lambda cell: cast_cell(cell, "Int16"), {"32767": 32767, "40000": None}),
    "undeclared_datatype": (lambda cell: cast_cell(cell, None), {" any ": "any"}),
    "binary": (
        lambda cell: cast_stored_value(cell, "Binary"),
        {"QQ==": b"A", "?": None},
    ),
    "point": (
        lambda cell: cast_stored_value(cell, "GeographyPoint"),
        {"1.5, -2": (1.5, -2.0), "x": None},
    ),
    "time_of_day": (
        lambda cell: cast_stored_value(cell, "TimeOfDay"),
        {"23:59:00": "23:59:00", "24:00:00": None},
    ),
    "instant": (
        lambda cell: dates.format_utc_timestamp(
            cast_stored_value(cell, "DateTimeOffset")
        ),
        {
            "2017-01-02 03:04:05": "2017-01-02 03:04:05",
            "2017-01-02T03:04:05.000-06:00": "2017-01-02 09:04:05",
            "1/2/17": None,
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_function_returns_expected_values(spark, name):
    column_function, expected = EXAMPLES[name]
    assert evaluate_column_function(spark, column_function, expected) == expected


def test_hashed_ids_do_not_collide_across_key_parts_or_sets(spark):
    keys = [
        ("s", "a-b", "c"),
        ("s", "a", "b-c"),
        ("t", "a", "b-c"),
        ("s", "1:a", ""),
        ("s", "", "1:a"),
        ("s", "a", None),
    ]
    *ids, incomplete_key_id = (
        spark.range(1)
        .select(
            *(
                identifiers.build_hashed_id(set_name, lit(a), lit(b))
                for set_name, a, b in keys
            )
        )
        .first()
    )
    assert len(set(ids)) == len(ids) and {len(hashed_id) for hashed_id in ids} == {64}
    assert incomplete_key_id is None


def test_rejects_unknown_datetime_format_field():
    with pytest.raises(ValueError, match="YY"):
        dates.datetime_format_to_regex("MM/dd/YY")
