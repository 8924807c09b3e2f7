"""Column functions: devices, calendar weeks, day-first dates, log lines."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import date_key, device_of, parse_day_first, shift_years, text_key
from starloom.plans.dimensions import build_dim_date
from starloom.plans.staging import classify_log_lines, parse_access_log, render_log_lines


def test_device_rule(spark):
    cases = [
        ("M/5 (Windows NT 10.0; Win64) A (K)", "Windows NT 10.0"),
        ("M/5 (PlayStation 4) A (x; y)", "PlayStation 4"),
        ("a;b (X11)", "X11"),
        ("M (a (b) c; d)", "a (b"),
        ("ab) c", "ab"),
        ("M ( iPad ; x)", " iPad "),
        ("M ()", ""),
        ("curl/8.0", None),
        ("M (open", None),
        ("a;b (X11; L)", None),
        ("-", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "ua string")
    got = [r[0] for r in df.select(device_of("ua")).collect()]
    assert got == [d for _, d in cases]


def test_calendar_weeks(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 10957
    rows = {
        r["the_date"]: r
        for r in cal.where(
            F.col("the_date").isin(
                [dt.date(2010, 1, 1), dt.date(2010, 1, 3), dt.date(2016, 2, 29), dt.date(2028, 12, 31), dt.date(2039, 12, 31)]
            )
        ).collect()
    }
    expect = {
        dt.date(2010, 1, 1): (1, 53, 6),
        dt.date(2010, 1, 3): (2, 53, 1),
        dt.date(2016, 2, 29): (10, 9, 2),
        dt.date(2028, 12, 31): (54, 52, 1),
        dt.date(2039, 12, 31): (53, 52, 7),
    }
    for day, (us, iso, wd) in expect.items():
        r = rows[day]
        assert (r["the_week"], r["the_iso_week"], r["the_day_of_week"]) == (us, iso, wd)
    first = rows[dt.date(2016, 2, 29)]
    assert first["the_day_name"] == "Monday" and first["the_month_name"] == "February"
    assert first["sk_date"] == 20160229 and first["the_last_of_year"] == dt.date(2016, 12, 31)


def test_day_first_dates(spark):
    df = spark.createDataFrame(
        [("1/2/2016",), ("31/12/9999",), ("31/02/2016",), ("29/02/2016",), (" 07/11/1955 00:36:00",),
         ("1988-02-12",), ("n/a",), ("",), (None,), ("01/01/10000",)],
        "t string",
    )
    rows = df.select(
        parse_day_first("t").alias("d"), date_key(parse_day_first("t")).alias("k"),
        date_key(shift_years(parse_day_first("t"), 5)).alias("s"),
    ).collect()
    assert rows[0]["d"] == dt.date(2016, 2, 1)
    assert rows[1]["k"] == 99991231
    assert rows[2]["d"] is None
    assert rows[3]["s"] == 20210228
    assert rows[4]["d"] == dt.date(1955, 11, 7)
    assert all(r["d"] is None for r in rows[5:])


def test_text_key(spark):
    df = spark.createDataFrame([("Ana Pérez  ",), ("  ana",), (None,)], "t string")
    assert [r[0] for r in df.select(text_key("t")).collect()] == ["ana pérez", "  ana", None]


# Log lines below are made up for the test.
LINES = [
    '192.0.2.1 DOC00000007 user7 [31/Dec/2021:23:30:00 -0300] "GET /view HTTP/1.1" 200 512 "-" "Mozilla/5.0 (X11; Linux x86_64)"',
    '2001:db8::1 - - [01/Nov/2025:11:22:51 0000] "GET /a?q=\\"x\\" HTTP/1.1" 404 - "-" "-"',
    '10.0.0.1 - bob [01/Nov/2025:11:22:51 +0530] "POST /b HTTP/1.1" 500 12 "http://r" "A (' + "x" * 20000 + ')"',
    '10.0.0.2 - bob [01/Nov/2025:11:22:51 +0000] GET /c HTTP/1.1 200 1 "-" "ua"',
    '10.0.0.3 - bob [01/Nov/2',
    "",
    "\\x16\\x03\\x01 garbage",
    '10.0.0.4 - bob [01/Foo/2025:11:22:51 +0000] "GET / HTTP/1.1" 200 1 "-" "ua"',
    '10.0.0.5  - bob [01/Nov/2025:11:22:51 +0000] "GET / HTTP/1.1" 200 1 "-" "ua"',
]


def _lines(spark):
    return spark.createDataFrame(
        [("access-20251101-web00.log", i + 1, line) for i, line in enumerate(LINES)],
        "file_name string, line_no bigint, line string",
    )


def test_log_validity_and_fields(spark):
    classified = {r["line_no"]: r for r in classify_log_lines(_lines(spark)).collect()}
    assert [classified[i + 1]["valid"] for i in range(len(LINES))] == [True, True, True] + [False] * 6
    first = classified[1]
    assert first["received_at"] == dt.datetime(2022, 1, 1, 2, 30)
    assert first["zone_offset_minutes"] == -180 and first["status"] == 200 and first["bytes"] == 512
    second = classified[2]
    assert second["host"] == "2001:db8::1" and second["bytes"] is None
    assert second["request"] == 'GET /a?q=\\"x\\" HTTP/1.1' and second["user_agent"] == "-"
    assert second["zone_offset_minutes"] == 0
    assert len(classified[3]["user_agent"]) == 20004


def test_render_round_trip(spark):
    parsed = parse_access_log(_lines(spark))
    rendered = render_log_lines(parsed)
    reparsed = parse_access_log(rendered)
    cols = [c for c in parsed.columns]
    assert sorted(map(tuple, parsed.select(cols).collect())) == sorted(map(tuple, reparsed.select(cols).collect()))
    # Lines written with a signed zone render back exactly.
    got = {r["line_no"]: r["line"] for r in rendered.collect()}
    assert got[1] == LINES[0] and got[3] == LINES[2]
    assert got[2] == LINES[1].replace(" 0000]", " +0000]")


def test_odd_log_lines_neither_pass_nor_stop_a_job(spark):
    from starloom.plans.staging import classify_log_lines
    from starloom.plans.traffic import log_file_audit

    # Made-up lines: one ends in a carriage return, one has 20 digits of bytes.
    line = '10.0.0.1 - ana [01/Nov/2025:01:00:00 +0000] "GET / HTTP/1.1" 200 {} "-" "agent"'
    lines = [("no-date.log", 1, line.format(5) + "\r"), ("access-99999999.log", 1, line.format("9" * 20))]
    classified = classify_log_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert {r.file_name: (r.valid, r.bytes) for r in classified.collect()} == {
        "no-date.log": (False, None), "access-99999999.log": (True, None),
    }
    assert log_file_audit(classified).count() == 2


def test_log_fields_with_quotes_and_times_that_do_not_exist(spark):
    # Made-up lines: quotes in a host, an escaped quote in an agent, odd days, seconds and zones.
    line = '{} - ana [{}] "GET / HTTP/1.1" 200 1 "-" "{}"'
    noon = "01/NOV/2025:12:00:00 "
    cases = [
        (line.format('a"b', noon + "+0000", "x"), 'a"b', "x", dt.datetime(2025, 11, 1, 12)),
        (line.format("a", noon + "-0130", '\\"x'), "a", '\\"x', dt.datetime(2025, 11, 1, 13, 30)),
        (line.format("a", noon + "+1800", "x"), "a", "x", dt.datetime(2025, 10, 31, 18)),
        *[
            (line.format("a", when, "x"), "a", "x", None)
            for when in (noon + "+1801", noon + "+0060", "30/Feb/2025:12:00:00 +0000", "01/Ovd/2025:12:00:00 +0000",
                         "01/Nov/2025:24:00:00 +0000", "01/Nov/2025:12:00:60 +0000")
        ],
        (line.format("a", noon + "+0000", 'x"y'), None, None, None),
    ]
    rows = spark.createDataFrame([("f", i, c[0]) for i, c in enumerate(cases)], "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["host"], r["user_agent"], r["received_at"]) for r in classify_log_lines(rows).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
