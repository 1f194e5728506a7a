"""Column expressions: experience parsing, token counts, keys and names."""

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxkit.functions import full_name, normal_key, normal_spaces, parse_years, token_count, utc_date

YEARS = [
    ("= 23", 23),
    ("=23", 23),
    ("= 23.4", 23),
    ("23", 23),
    (" = 7", None),
    ("=  9 ", 9),
    ("n/a", None),
    ("= 3e1", None),
    ("", None),
    (None, None),
    ("= 50.9", 50),
    ("-3.7", -3),
    ("+5", 5),
    ("= 99999999999", None),
    ("5.", None),
    (".5", None),
    ("= =4", None),
]


def test_parse_years(spark):
    df = spark.createDataFrame([(t,) for t, _ in YEARS], "t string")
    got = [r[0] for r in df.select(parse_years("t")).collect()]
    assert got == [e for _, e in YEARS]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_years_ignores_ansi_setting(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in YEARS], "t string")
        assert [r[0] for r in df.select(parse_years("t")).collect()] == [e for _, e in YEARS]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_token_count_edges(spark):
    rows = [("10001 10002",), ("",), ("a  b",), ("a ",), (None,)]
    df = spark.createDataFrame(rows, "z string")
    assert [r[0] for r in df.select(token_count("z")).collect()] == [2, 1, 3, 2, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab 1", max_size=12), min_size=1, max_size=8))
def test_token_count_is_spaces_plus_one(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "z string")
    got = [r[0] for r in df.select(token_count("z")).collect()]
    assert got == [t.count(" ") + 1 for t in texts]


def test_keys_and_names(spark):
    df = spark.createDataFrame([("  abc  def ", "x", None), (None, None, None)], "a string, b string, c string")
    row = df.select(normal_key("a"), normal_spaces("a"), full_name("a", "b"), full_name("c", "c")).collect()
    assert tuple(row[0]) == ("ABC  DEF", "ABC DEF", "  abc  def  x", "")
    assert tuple(row[1]) == (None, None, "", "")


def test_utc_date_ignores_session_zone(spark):
    ts = datetime(2023, 5, 31, 23, 30, tzinfo=timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(day) == "2023-05-31"
