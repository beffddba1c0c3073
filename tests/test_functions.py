"""Test column expressions against hand-written expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import posexplode
from pyspark.sql.types import IntegerType

from screentide.functions.calendar import (
    local_day,
    local_hour,
    time_bucket_index,
    time_bucket_start,
    week_start,
)
from screentide.functions.demographics import age_band, normalise_gender
from screentide.functions.expressions import literal, named
from screentide.functions.parsing import (
    split_csv_line,
    unquote_field,
    parse_as,
    parse_timestamp,
)
from screentide.operators.cleaning import clean, with_local_day
from tests.comparing import assert_rows, at, make_df


def _assert_maps(spark, input_type: str, column, cases: dict) -> None:
    input_df = make_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert_rows(input_df.withColumn("y", column), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_demographics_are_unpacked_and_recoded(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {
        "25-M": (25, "M"),
        "34-F": (34, "F"),
        "40-H": (40, "M"),
        "29-m": (29, "M"),
        "22-f": (22, "F"),
        "30-h": (30, "h"),
        "25": (25, None),
        "25-": (25, ""),
        None: (None, None),
        "Male 25-34": (None, "34"),
        "-5-M": (None, "5"),
        "25.7-F": (25, "F"),
        " +31 -M -fr": (31, "M "),
        "99999999999-F": (None, "F"),
    }
    raw_df = make_df(
        spark, [(text, text) for text in cases], "text string, age_gender string"
    )
    assert_rows(clean(raw_df), [(text, *parts) for text, parts in cases.items()])


def test_normalise_gender_accepts_custom_mapping(spark):
    _assert_maps(
        spark, "string", normalise_gender("x", {"h": "M"}), {"h": "M", "H": "H"}
    )
    _assert_maps(spark, "string", normalise_gender("x", {}), {"H": "H"})


def test_age_band_boundaries(spark):
    boundaries = {
        "moins de 15 ans": (0, 14),
        "15-25 ans": (15, 25),
        "26-35 ans": (26, 35),
        "35-45 ans": (36, 45),
        "plus de 45 ans": (46, 137),
        None: (None,),
    }
    cases = {age: label for label, ages in boundaries.items() for age in ages}
    _assert_maps(spark, "int", age_band("x"), cases)


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Paris", "Asia/Kolkata"])
def test_local_day_uses_paris_time_in_any_session_time_zone(
    spark, configure, session_zone
):
    configure("spark.sql.session.timeZone", session_zone)
    cases = {
        "2021-01-01 22:59:59": "2021-01-01",
        "2021-01-01 23:00:00": "2021-01-02",
        "2021-07-01 21:59:59": "2021-07-01",
        "2021-07-01 22:00:00": "2021-07-02",
        "2021-03-27 23:00:00": "2021-03-28",
        "2021-03-28 22:00:00": "2021-03-29",
        "2021-10-30 22:00:00": "2021-10-31",
        "2021-10-31 22:00:00": "2021-10-31",
        "1969-12-31 22:59:59.5": "1969-12-31",
    }
    expected = [(text, date.fromisoformat(day)) for text, day in cases.items()]
    text_df = make_df(spark, [(text,) for text in cases], "text string")
    for timestamp_expr in (
        "text",
        "CAST(text AS TIMESTAMP_NTZ)",
        "CAST(text || 'Z' AS TIMESTAMP)",
    ):
        input_df = text_df.selectExpr("text", f"{timestamp_expr} AS timestamp")
        assert_rows(with_local_day(input_df, name="timestamp"), expected)


def test_local_hour_local_day_and_week_start(spark):
    dst_overlap_cases = {
        at("2023-10-29 00:30"): 2,
        at("2023-10-29 01:30"): 2,
        None: None,
    }
    _assert_maps(spark, "timestamp_ntz", local_hour("x"), dst_overlap_cases)
    tokyo_cases = {at("2023-10-29 15:00"): date(2023, 10, 30)}
    _assert_maps(spark, "timestamp_ntz", local_day("x", "Asia/Tokyo"), tokyo_cases)
    monday = date(2023, 10, 23)
    _assert_maps(
        spark, "date", week_start("x"), {monday: monday, date(2023, 10, 29): monday}
    )


def test_time_buckets_round_down_before_and_after_epoch(spark):
    rows = [(at("1969-12-31 23:59:59.9"),), (at("2023-03-12 02:59"),)]
    timestamps_df = make_df(spark, rows, "x timestamp_ntz")
    starts_df = timestamps_df.select(time_bucket_index("x").alias("n")).select(
        time_bucket_start("n")
    )
    assert_rows(starts_df, [(at("1969-12-31 23:00"),), (at("2023-03-12 02:00"),)])


def test_timestamps_are_parsed_into_utc(spark):
    same_instant = [
        "2023-10-23 08:00:00",
        "2023-10-23T08:00:00Z",
        "2023-10-23T10:00:00+02:00",
        "2023-10-23T08:00:00.000Z",
        "2023-10-23T08:00",
    ]
    invalid = [
        "2023-02-30 08:00:00",
        "2023-10-23 25:00:00",
        "23/10/2023",
        "now",
        "2023",
        None,
    ]
    cases = dict.fromkeys(same_instant, at("2023-10-23 08:00")) | dict.fromkeys(invalid)
    _assert_maps(spark, "string", parse_timestamp("x"), cases)


def test_integer_parsing_is_strict(spark):
    cases = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", "3.5", " 3", "3\n", "1e3", "", None])
    _assert_maps(spark, "string", parse_as("x", IntegerType()), cases)


def test_csv_parsing_handles_quoted_and_empty_fields(spark):
    cases = {
        "a,b": ["a", "b"],
        ",a,,": [None, "a", None, None],
        '"a,b","",c': ["a,b", None, "c"],
        '",", d ': [",", " d "],
        r'"a ""b"", c","a \"b\", c\\",x\y': ['a "b", c', 'a "b", c\\', "x\\y"],
        '"unclosed,b': ['"unclosed', "b"],
        '"' + '"",' * 50_000 + '"': ['",' * 50_000],
    }
    lines_df = make_df(spark, list(enumerate(cases)), "number int, x string")
    fields_df = lines_df.select("number", posexplode(split_csv_line("x")))
    expected = [
        (line_number, position, field)
        for line_number, fields in enumerate(cases.values())
        for position, field in enumerate(fields)
    ]
    assert_rows(fields_df.withColumn("col", unquote_field("col")), expected)


def test_special_characters_round_trip_in_literals_and_column_names(spark):
    texts = [
        "l'info",
        "back\\slash",
        "`tick`",
        "${spark.app.name}",
        "new\nline",
        "🎈",
        "a.b",
    ]
    row = (
        spark.range(1)
        .select(*named(**{text: literal(text) for text in texts[:3]}))
        .first()
    )
    assert row.asDict() == {text: text for text in texts[:3]}
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
