"""Missing values, time parsing and strict casts on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablescrub.functions import (
    cast_int_column,
    format_timestamp,
    parse_timestamp,
    score_check_counts,
)
from tablescrub.functions.text import without_accents


def test_unpadded_time_parses_and_formats_padded(spark):
    df = spark.createDataFrame([("2018-1-2 3:04:05",)], "t string")
    row = df.select(
        parse_timestamp(F.col("t")).alias("ts"), format_timestamp(parse_timestamp(F.col("t"))).alias("s")
    ).first()
    assert row.ts == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert row.s == "2018-01-02 03:04:05"


@pytest.mark.parametrize(
    "text",
    [
        # Made-up malformed time texts, one per rejected shape.
        "2018-02-30 00:00:00",
        "2018-02-29 12:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 23:60:00",
        "2018-01-01 23:00:60",
        " 2018-01-01 23:00:00",
        "2018-01-01T23:00:00",
        "2018",
        "junk",
        "",
        "unknown",
        "06/03/2017 10:20",
        None,
    ],
)
def test_values_that_do_not_parse_become_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp(F.col("t")).alias("ts")).first().ts is None


def test_leap_day_parses(spark):
    df = spark.createDataFrame([("2016-02-29 23:59:59",)], "t string")
    assert df.select(parse_timestamp(F.col("t")).alias("ts")).first().ts == dt.datetime(
        2016, 2, 29, 23, 59, 59
    )


def test_session_time_zone_does_not_shift(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:00:00",)], "t string")
        row = df.select(
            parse_timestamp(F.col("t")).alias("ts"),
            format_timestamp(parse_timestamp(F.col("t"))).alias("s"),
        ).first()
        assert row.s == "2017-10-15 00:00:00"
        assert row.ts == dt.datetime(2017, 10, 15, 0, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_integer_cast_truncates_toward_zero(spark):
    df = spark.createDataFrame([(4.9,), (-4.9,), (4.5,), (5.0,)], "s double")
    out = cast_int_column(df, "s")
    assert [r.s for r in out.collect()] == [4, -4, 4, 5]
    assert out.schema["s"].dataType.simpleString() == "bigint"


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf"), float("-inf")])
def test_integer_cast_fails_eagerly_on_missing_or_infinite(spark, bad):
    df = spark.createDataFrame([(1.0,), (bad,)], "s double")
    with pytest.raises(ValueError):
        cast_int_column(df, "s", validate=True)


def test_integer_cast_guard_fires_when_evaluated(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "s double")
    lazy = cast_int_column(df, "s", validate=False)
    with pytest.raises(Exception):
        lazy.collect()


def test_score_check_counts(spark):
    df = spark.createDataFrame(
        [(1.0,), (4.5,), (None,), (float("nan"),), (float("inf"),), (-2.25,)], "s double"
    )
    row = score_check_counts(df, "s").first()
    assert (row.n_rows, row.n_missing, row.n_infinite, row.n_fractional, row.valid) == (
        6, 2, 1, 2, False,
    )


def _python_parse(text):
    """Brute-force reading of the time rule: exact shape, then a real calendar time."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def test_parsing_agrees_with_a_plain_calendar_check(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    digits = st.text(alphabet="0123456789", min_size=1, max_size=2)
    shaped = st.builds(
        lambda y, a, b, c, d, e: f"{y}-{a}-{b} {c}:{d}:{e}",
        st.integers(1900, 2100).map(str), digits, digits, digits, digits, digits,
    )
    texts = st.one_of(shaped, st.text(alphabet="0123456789-: T", max_size=20))
    samples = []

    @settings(max_examples=400, database=None, deadline=None)
    @given(texts)
    def collect(t):
        samples.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    got = df.select("t", parse_timestamp(F.col("t")).alias("ts"),
                    format_timestamp(parse_timestamp(F.col("t"))).alias("s")).collect()
    for r in got:
        expected = _python_parse(r.t)
        assert r.ts == expected, r.t
        assert r.s == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None), r.t


def test_a_column_can_accept_another_layout(spark):
    from tablescrub.functions.timestamps import ISO_T_SHAPE
    from tablescrub.plans.cleaning import parse_time_columns

    # Made-up time texts in two layouts.
    df = spark.createDataFrame(
        [("2018-01-02T03:04:05", "2018-01-02T03:04:05"), ("2018-01-02 03:04:05", "2018-02-30T00:00:00")],
        "a string, b string",
    )
    out = parse_time_columns(df, ["a", "b"], shapes={"b": ISO_T_SHAPE}).collect()
    assert [r.a for r in out] == [None, dt.datetime(2018, 1, 2, 3, 4, 5)]
    assert [r.b for r in out] == [dt.datetime(2018, 1, 2, 3, 4, 5), None]


def test_a_line_break_after_a_time_is_not_a_time(spark):
    from tablescrub.functions.timestamps import parse_timestamp, parses

    rows = [("2018-01-02 03:04:05",), ("2018-01-02 03:04:05\n",), ("2018-01-02 03:04:05\r\n",), ("\n2018-01-02 03:04:05",)]
    df = spark.createDataFrame(rows, "t string").select(parse_timestamp(F.col("t")).isNotNull(), parses(F.col("t")))
    assert [tuple(r) for r in df.collect()] == [(True, True)] + [(False, False)] * 3


def test_accents_go_from_letters_and_as_marks_of_their_own(spark):
    # Made-up names; the second has its accents as separate marks.
    rows = [("São Ångström Łódź",), ("Sa\u0303o A\u030angstro\u0308m Ło\u0301dz\u0301",), ("ệ ǖ ñ",), ("plain",), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "c string").coalesce(1).select(without_accents(F.col("c"))).collect()]
    assert found == ["Sao Angstrom Łodz", "Sao Angstrom Łodz", "e u n", "plain", None]
