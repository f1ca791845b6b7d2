"""Edge cases of the column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from edrlens.functions import (
    is_success_code,
    is_successful_reply,
    is_valid_int,
    mime_base,
    normalize_mime,
    parse_text_time,
    total_bytes,
    url_domain,
    utc_date,
    year_of,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_total_bytes_widens_and_propagates_null(spark):
    df = spark.createDataFrame([(2147483647, 1), (None, 7), (5, 6)], "d int, u int")
    got = [r[0] for r in df.select(total_bytes("d", "u")).collect()]
    assert got == [2147483648, None, 11]


def test_url_domain_is_the_third_slash_piece(spark):
    cases = {
        "http://a.com": "a.com",
        "http://u:p@A.com:80/x": "u:p@A.com:80",
        "http://a.com?q=1": "a.com?q=1",
        "a.com/p/q": "q",
        "a.com/p": "",
        "http://": "",
        "http:///x": "",
        "": "",
        "http://münchen.example/": "münchen.example",
    }
    df = one_col(spark, list(cases) + [None])
    got = dict(df.select("v", url_domain("v")).collect())
    assert got == {**cases, None: None}


def test_mime_normalisation(spark):
    cases = {
        "Text/HTML; charset=x": ("text/html", "text/html"),
        '"text/html; a=b"': ('"text/html', "text/html"),
        "text/html ;x": ("text/html ", "text/html "),
        '""a""': ('""a""', '"a"'),
        ";": ("", ""),
        ";x": ("", ""),
        '"': ('"', ""),
        "": ("", ""),
    }
    df = one_col(spark, list(cases) + [None])
    got = {r[0]: (r[1], r[2]) for r in df.select("v", mime_base("v"), normalize_mime("v")).collect()}
    assert got == {**cases, None: (None, None)}


def test_successful_reply_needs_exactly_three_characters(spark):
    keep = ["200", "299", "204"]
    drop = ["+200", "0200", "2000", "200.0", "abc", " 200", "200\n", "", "199", "300"]
    df = one_col(spark, keep + drop + [None])
    got = {r[0] for r in df.where(is_successful_reply("v")).collect()}
    assert got == set(keep)


def test_integer_and_success_flags_are_never_null(spark):
    cases = {
        "200": (True, True),
        "299": (True, True),
        "+200": (True, True),
        "0200": (True, True),
        "-1": (True, False),
        "199": (True, False),
        "300": (True, False),
        "2000": (True, False),
        "2147483647": (True, False),
        "2147483648": (False, False),
        "200.0": (False, False),
        " 200": (False, False),
        "abc": (False, False),
        "": (False, False),
    }
    df = one_col(spark, list(cases) + [None])
    got = {r[0]: (r[1], r[2]) for r in df.select("v", is_valid_int("v"), is_success_code("v")).collect()}
    assert got == {**cases, None: (False, False)}


def test_text_times_parse_only_in_the_exact_padded_form(spark):
    good = {
        "01/02/2019 03:04:05": datetime.datetime(2019, 1, 2, 3, 4, 5),
        "02/29/2020 23:59:59": datetime.datetime(2020, 2, 29, 23, 59, 59),
    }
    bad = ["1/2/2019 3:04:05", "02/30/2019 00:00:00", "13/01/2019 00:00:00", "01/01/2019 25:00:00",
           "bad", "N/A", "", "2019-01-02T03:04:05", "01/02/2019 03:04:05 "]
    df = one_col(spark, list(good) + bad + [None])
    got = dict(df.select("v", parse_text_time("v")).collect())
    assert {k: got[k] for k in good} == good
    assert all(got[k] is None for k in bad + [None])


def test_dates_and_years_are_utc_whatever_the_session_zone(spark):
    ts = datetime.datetime(2026, 12, 31, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("t").alias("d"), year_of("t").alias("y")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == datetime.date(2026, 12, 31)
    assert row.y == 2026


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["x"]).select(
        url_domain("v"), normalize_mime("v"), is_valid_int("v"), parse_text_time("v"),
        F.lit(1),
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_keep_matching_and_in_place_timestamp_parsing(spark):
    from edrlens.operators import keep_matching, parse_timestamps

    df = spark.createDataFrame(
        [("200", "01/02/2019 03:04:05", "x"), ("2000", "bad", "y"), (None, None, "z")],
        "code string, start string, other string",
    )
    assert [r.code for r in keep_matching(df, "code", r"\A2[0-9][0-9]\z").collect()] == ["200"]
    parsed = parse_timestamps(df, ["start"])
    assert parsed.columns == ["code", "start", "other"]
    assert [str(r.start) for r in parsed.collect()] == ["2019-01-02 03:04:05", "None", "None"]
