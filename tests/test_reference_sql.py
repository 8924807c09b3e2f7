"""Every fully specified job equals its DuckDB reference SQL."""

import pytest

from compare import duckdb_rows, same_rows
from starloom import jobs
from starloom.plans import reference_sql

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference(spark, data_dir, folder, name):
    source_dir = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, source_dir)
    cols, expected = duckdb_rows(source_dir, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg


@pytest.mark.parametrize("folder", FOLDERS)
def test_convert_leads_matches_reference(spark, data_dir, folder):
    source_dir = f"{data_dir}/{folder}"
    df = jobs.convert_leads(spark, source_dir).drop("sk_customer")
    cols, expected = duckdb_rows(source_dir, reference_sql.CONVERT_LEADS_WITHOUT_KEYS_SQL)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.LOADS_WITHOUT_KEYS_SQL))
def test_loads_match_reference_without_keys(spark, data_dir, folder, name):
    source_dir = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, source_dir)
    keys = [c for c in df.columns if c.startswith("sk_")]
    assert all(r[0] > 0 for r in df.select(keys[0]).collect())
    assert df.select(keys[0]).distinct().count() == df.count()
    cols, expected = duckdb_rows(source_dir, reference_sql.LOADS_WITHOUT_KEYS_SQL[name])
    ok, msg = same_rows([tuple(r) for r in df.select(cols).collect()], expected)
    assert ok, msg
