"""Streaming jobs over a log folder, with a restart and a rerun.

The log lines are made up for the test.
"""

import os

from pyspark.sql import functions as F

from starloom import schemas, streaming
from starloom.plans.dimensions import load_dim_companies, load_dim_customer
from starloom.plans.staging import stage_weblogs
from starloom.sources.files import read_log_lines, write_log_lines


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _hit(user, day, hour, agent="M (X11; L)"):
    return f'10.0.0.1 - {user} [{day:02d}/Nov/2025:{hour:02d}:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "{agent}"'


def _customers(spark):
    companies = load_dim_companies(None, spark.createDataFrame([(2, "Buyer", "Customer")], schemas.COMPANIES))
    people = spark.createDataFrame(
        [(10, "Ana", "1/2/1980", "D10", 2, "Chile", "ana"), (11, "Bo", "1/2/1981", "D11", 2, "Chile", "bo")],
        schemas.CUSTOMERS,
    )
    return load_dim_customer(None, people, companies)


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    logs, staged, quarantine, ckpt = (os.path.join(scratch, n) for n in ("logs", "staged", "quarantine", "ckpt"))
    os.makedirs(logs)
    _write(logs, "access-20251101-web00.log", [_hit("ana", 1, 1), _hit("ana", 1, 1), "garbage", _hit("bo", 1, 2)])
    streaming.ingest_new_logs(spark, logs, staged, quarantine, ckpt, files_per_batch=1).awaitTermination()
    _write(logs, "access-20251102-web00.log", [_hit("bo", 2, 3), _hit("ana", 1, 23)])
    _write(logs, "access-20251102-web01.log", [_hit("-", 2, 4)])
    streaming.ingest_new_logs(spark, logs, staged, quarantine, ckpt, files_per_batch=1).awaitTermination()
    streaming.ingest_new_logs(spark, logs, staged, quarantine, ckpt, files_per_batch=1).awaitTermination()

    got = streaming.read_batches(spark, staged, schemas.STG_WEBLOGS).select(schemas.STG_WEBLOGS.fieldNames())
    expected, rejected = stage_weblogs(read_log_lines(spark, logs))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 6
    bad = streaming.read_batches(spark, quarantine, "file_name string, line_no bigint, line string").collect()
    assert [(r["file_name"], r["line_no"]) for r in bad] == [("access-20251101-web00.log", 3)]


def test_parts_of_a_log_file_are_numbered_one_at_a_time(spark, scratch):
    logs, staged, quarantine, ckpt = (os.path.join(scratch, n) for n in ("logs", "staged", "quarantine", "ckpt"))
    lines = [("access-20251101-web00.log", i + 1, _hit("ana", 1, i % 24)) for i in range(40)]
    write_log_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), logs, lines_per_part=9)
    streaming.ingest_new_logs(spark, logs, staged, quarantine, ckpt, files_per_batch=1).awaitTermination()
    got = streaming.read_batches(spark, staged, schemas.STG_WEBLOGS).select("line_no", F.hour("received_at")).collect()
    assert sorted(map(tuple, got)) == [(i + 1, i % 24) for i in range(40)]


def test_running_counts_survive_restarts(spark, scratch):
    logs, out, ckpt, dev_out, dev_ckpt = (
        os.path.join(scratch, n) for n in ("logs", "out", "ckpt", "dev_out", "dev_ckpt")
    )
    os.makedirs(logs)
    customers = _customers(spark)
    _write(logs, "access-20251101-web00.log", [_hit("ana", 1, 1), _hit("ana", 1, 2), _hit("ghost", 1, 3)])
    for run in range(2):
        streaming.stream_daily_visits(spark, logs, customers, out, ckpt, files_per_batch=1).awaitTermination()
        streaming.stream_device_counts(spark, logs, customers, dev_out, dev_ckpt, files_per_batch=1).awaitTermination()
        if run == 0:
            # A later file brings a late line for 1 November and a new day.
            _write(logs, "access-20251102-web00.log", [_hit("ana", 1, 23, "M (iPad; x)"), _hit("BO", 2, 5)])
    daily = streaming.latest_counts(spark, out, ["sk_customer", "visit_date", "device"])
    got = sorted((str(r["visit_date"]), r["device"], r["hits"]) for r in daily.collect())
    assert got == [("2025-11-01", "X11", 2), ("2025-11-01", "iPad", 1), ("2025-11-02", "X11", 1)]
    devices = streaming.latest_counts(spark, dev_out, ["device"])
    assert sorted((r["device"], r["visits"]) for r in devices.collect()) == [("X11", 3), ("iPad", 1)]
    assert daily.where(F.col("hits") <= 0).count() == 0


def test_late_tolerance_drops_only_lines_older_than_it(spark, scratch):
    logs, out, ckpt = (os.path.join(scratch, n) for n in ("logs", "out", "ckpt"))
    os.makedirs(logs)
    customers = _customers(spark)
    _write(logs, "access-20251110-web00.log", [_hit("ana", 10, 1), _hit("ana", 10, 2)])
    for delivery in range(2):
        streaming.stream_daily_visits(
            spark, logs, customers, out, ckpt, late_tolerance="1 day", files_per_batch=1
        ).awaitTermination()
        if delivery == 0:
            _write(logs, "access-20251111-web00.log", [_hit("ana", 1, 5), _hit("ana", 10, 20), _hit("ana", 11, 1)])
    got = sorted((str(r["visit_date"]), r["hits"]) for r in streaming.latest_counts(
        spark, out, ["sk_customer", "visit_date", "device"]).collect())
    assert got == [("2025-11-10", 3), ("2025-11-11", 1)]


def test_streamed_visits_equal_the_daily_load_after_a_restart(spark, scratch):
    from starloom.plans.facts import load_fact_webvisits

    logs, fact, quarantine, ckpt = (os.path.join(scratch, n) for n in ("logs", "fact", "quarantine", "ckpt"))
    os.makedirs(logs)
    people = _customers(spark)

    def run():
        streaming.stream_fact_webvisits(spark, logs, people, fact, quarantine, ckpt).awaitTermination()

    _write(logs, "access-20251101-web00.log", [_hit("ana", 1, 1), _hit("ana", 1, 1), "garbage", _hit("bo", 1, 2, "-")])
    run()
    # A late hit for a loaded day is dropped, one for another day counts.
    _write(logs, "access-20251102-web00.log", [_hit("ana", 1, 23), _hit("bo", 2, 3), _hit("-", 2, 4)])
    _write(logs, "access-20251103-web00.log", [_hit("bo", 2, 5), _hit("ana", 3, 1), _hit("nobody", 3, 1)])
    run()
    run()
    got = streaming.read_batches(spark, fact, schemas.FACT_WEBVISITS).select(schemas.FACT_WEBVISITS.fieldNames()).collect()
    expected = load_fact_webvisits(None, stage_weblogs(read_log_lines(spark, logs))[0], people).collect()
    assert sorted(str(r[1:]) for r in got) == sorted(str(r[1:]) for r in expected) and len(got) == 4
    assert len({r["sk_webvisit"] for r in got}) == 4
    assert [r["line"] for r in spark.read.parquet(quarantine).collect()] == ["garbage"]
