"""What keeps loads of large tables off the driver and their rows in place.

All rows are made up for the tests.
"""

import re

import pytest

from starloom import schemas
from starloom.config import BROADCAST_BYTES, apply_session_defaults
from starloom.plans.facts import daily_visit_counts
from starloom.plans.months import FACT_WEBVISITS, store_load
from starloom.plans.refresh import judge_lines
from starloom.plans.warehouse import WarehouseBuild, shuffle_partitions
from starloom.sources.files import read_log_lines, write_log_lines

BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned when no side is known to be small."""
    before = spark.conf.get(BROADCAST)
    spark.conf.set(BROADCAST, "-1")
    yield
    spark.conf.set(BROADCAST, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcasts_are_capped_and_never_raised(spark):
    before = spark.conf.get(BROADCAST)
    try:
        for given, kept in (("10MB", BROADCAST_BYTES), ("1000", 1000), ("-1", -1)):
            spark.conf.set(BROADCAST, given)
            apply_session_defaults(spark)
            assert int(spark.conf.get(BROADCAST).rstrip("b")) == kept
    finally:
        spark.conf.set(BROADCAST, before)


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path, no_broadcast):
    (tmp_path / "a.log").write_text("x\ny\n")
    lines = read_log_lines(spark, str(tmp_path))
    assert "SortMergeJoin" not in _plan(lines)
    assert sorted(map(tuple, lines.collect())) == [("a.log", 1, "x"), ("a.log", 2, "y")]


def test_hits_move_once_to_be_counted(spark, no_broadcast):
    hits = spark.createDataFrame([], schemas.STG_WEBLOGS)
    assert _plan(daily_visit_counts(hits, "drop")).count("Exchange hashpartitioning") == 1


def test_compressed_logs_are_read_as_written(spark, scratch):
    rows = [("a.log", number, f"line {number}") for number in range(1, 8)]
    write_log_lines(spark.createDataFrame(rows, schemas.ACCESS_LOG), f"{scratch}/logs", lines_per_part=3, compression="lz4")
    lines = read_log_lines(spark, f"{scratch}/logs")
    assert all(path.endswith(".lz4") for path in lines.inputFiles())
    assert sorted(map(tuple, lines.collect())) == rows


def test_accepted_lines_leave_their_text_behind(spark):
    good = '10.0.0.1 - ana [01/Nov/2025:01:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "M (X11; L)"'
    wide = good.replace("M (X11", "M" * 301 + " (X11")
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate((good, wide, "garbage"))], schemas.ACCESS_LOG)
    got = {r["line_no"]: r for r in judge_lines(raw).collect()}
    assert (got[0]["line"], got[0]["request"], got[0]["remote_user"]) == (None, None, "ana")
    assert (got[1]["line"], got[1]["request"], got[1]["too_wide"]) == (wide, "GET / HTTP/1.1", True)
    assert (got[2]["line"], got[2]["reject_reason"]) == ("garbage", "malformed line")


def test_shuffles_have_more_partitions_for_larger_sources():
    state = (("in/access_log.parquet/a", 3 << 30, 0), ("in/access_log.parquet/b", 1 << 30, 0), ("in/other.parquet", 9 << 40, 0))
    assert shuffle_partitions(state, 200) == 1024
    assert shuffle_partitions(state[2:], 200) == 200


def test_visits_are_counted_without_storing_every_parsed_line(spark, scratch):
    line = '10.0.0.1 - ana [01/Nov/2025:01:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "M (X11; L)"'
    rows = {
        "access_log": ([("a.log", 1, line), ("a.log", 2, line), ("a.log", 3, "garbage")], schemas.ACCESS_LOG),
        "companies": ([(1, "Acme", "Customer")], schemas.SOURCES["companies"]),
        "customers": ([(7, "Ana", "01/02/1990", "D1", 1, "Peru", "Ana")], schemas.SOURCES["customers"]),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    build = WarehouseBuild(spark, f"{scratch}/in")
    assert [(r["username"], r["no_visits"]) for r in build.fact_webvisits_recount.collect()] == [("Ana", 2)]
    assert "classified_log" not in vars(build)
    assert build.classified_log.count() == 3
    assert [r["no_visits"] for r in build.fact_webvisits.collect()] == [2]


def test_code_that_judges_log_lines_is_short_enough_to_be_compiled(spark, scratch, capsys):
    spark.createDataFrame([("a.log", 1, "x")], schemas.ACCESS_LOG).write.parquet(f"{scratch}/lines")
    judge_lines(spark.read.parquet(f"{scratch}/lines")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes for good.
    assert sizes and max(sizes) < 8000


def test_rows_of_a_first_load_are_written_once(spark, scratch, monkeypatch):
    def copied(*_):
        raise AssertionError("the rows were copied before they were written to their months")

    monkeypatch.setattr("starloom.plans.months.materialize", copied)
    days = [20250131, 20250201, 20250228, None]
    visits = [(key, 1, "10.0.0.1", "ann", "agent", day, "device", 2) for key, day in enumerate(days, 1)]
    names = "sk_webvisit, sk_customer, remote_host, username, user_agent, visit_date, device, no_visits".split(", ")
    loaded = spark.createDataFrame(visits, names).select(FACT_WEBVISITS.columns)
    folders, counts = store_load(spark, FACT_WEBVISITS, None, loaded, f"{scratch}/visits", "first")
    assert counts == {0: (1, 0), 202501: (1, 0), 202502: (2, 0)}
    assert {month: spark.read.parquet(folder).count() for month, folder in folders.items()} == {0: 1, 202501: 1, 202502: 2}
    assert store_load(spark, FACT_WEBVISITS, None, loaded.where("false"), f"{scratch}/visits", "empty") == ({}, {})
