"""The whole corpus pipeline on small tables made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F


def _text(i):
    return " ".join(f"word{(i * 31 + j * 7) % 997}" for j in range(40)) + "."


def test_every_stage_takes_effect_and_columns_keep_their_values(spark, tmp_path):
    leaked = "What is the greatest number of apples that fit into the old wooden box?"
    texts = [_text(i) for i in range(30)] + [_text(3), f"{_text(50)} {leaked}", "Too short.", None, ""]
    rows = [(i, t, "en", f"source{i % 3}", len(t or ""), 0.25, 999) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, lost double, n_words int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert ids - {3, 30} == set(range(30)) - {3} and len(ids & {3, 30}) == 1
    assert {(r["lost"], r["n_words"]) for r in found} == {(0.25, 999)}
    assert all(r["text"] == texts[r["doc_id"]] and 0 <= r["shard"] < 24 for r in found)


def test_an_empty_table_runs_through(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.lit(True)).count() == 0
