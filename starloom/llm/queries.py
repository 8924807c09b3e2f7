"""The operators applied to the tables of one source folder."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination,
    html_text,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    similarity_join,
    token_counts,
    toxicity,
    vector_codes,
    whitening,
)
from starloom.llm.vectors import usable_vectors
from starloom.operators.keys import materialize


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """One document in five is kept from every fit."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _labelled_texts(spark: SparkSession, source_dir: str, label: str, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents, the same ones each time."""
    labels = _table(spark, source_dir, "labels").where(F.col(label).isNotNull() & ~_held_out())
    chosen = labels.select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # Bounded by `rows`, so it may be broadcast.
    return _table(spark, source_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_rules_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether line-first cleaning keeps it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return quality_rules.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("lost", 4).alias("lost"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document among 24, and with a 25th in a region of its own."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    grown = sharding.place_rows(docs, "doc_id", sharding.even_tree(25), "grown_shard")
    placed = sharding.shard_rows(grown, "doc_id", sharding.even_tree(24))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"))
    basic = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(basic))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many other texts it resembles."""
    return similarity_join.similar_documents(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, as it is or with other values."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, with a model fitted on labelled ones."""
    how = toxicity.Settings()
    labelled = materialize(_labelled_texts(spark, source_dir, "toxic", how.sample_rows), "labelled-texts")
    model = toxicity.fit_toxicity(labelled, how=how)
    scored = toxicity.score_toxicity(_table(spark, source_dir, "documents"), model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt without bad examples."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    measured = materialize(quality_classifier.measure_texts(docs, ["doc_id"]), "text-measures")
    good = _table(spark, source_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("trusted"))
    training = measured.where(~_held_out()).join(good, "doc_id", "left").select("measures", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    model = quality_classifier.fit_quality(materialize(training, "training-measures"))
    return quality_classifier.score_quality(measured, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, source_dir: str, fit_pages: int = 2000) -> DataFrame:
    """The main text of every page, with a model fitted on at most ``fit_pages`` of them."""
    pages = _table(spark, source_dir, "pages")
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(fit_pages)
    # Bounded by `fit_pages`, so it may be broadcast.
    model = html_text.fit_pages(pages.select("page_id", "html").join(F.broadcast(chosen), "page_id"))
    return html_text.extract_text(pages, model, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of every document, under the vocabulary in ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), token_counts.read_vocabulary())


def whitened_vectors(spark: SparkSession, source_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on its principal components, scaled to variance 1, one row per component.

    Entries are taken in steps of 1/64, around a million.  ``deviation`` is the
    exact squared distance from the mean, times the squared number of rows
    (NULL beyond 64 bits).
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    usable = usable_vectors(_table(spark, source_dir, "embeddings"), "embedding", 2.0**40)
    vectors = materialize(usable.select("vec_id", steps.alias("steps")), "embedding-steps")
    places = vectors.select(F.posexplode("steps").alias("place", "value")).groupBy("place")
    sums = {r["place"]: (r["total"], r["n"]) for r in places.agg(F.sum("value").alias("total"), F.count("value").alias("n")).collect()}
    model = whitening.fit_whitening(vectors, "steps", components)
    if model is None:
        numbers = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.where("false").select("vec_id", F.from_json(F.lit("{}"), numbers).alias("found")).select("vec_id", "found.*")
    whole = "decimal(38,0)"
    gaps = F.zip_with("steps", F.lit([sums[p][0] for p in range(len(sums))]), lambda x, total: x * F.lit(model.rows) - total)
    deviation = F.aggregate(gaps, F.lit(0).cast(whole), lambda total, gap: (total + gap.cast("decimal(19,0)") * gap.cast("decimal(19,0)")).cast(whole))
    explained = F.lit([float(v) for v in model.variances / model.total_variance])
    error = whitening.identity_error(vectors, "steps", model)
    rows = whitening.whiten(vectors.withColumn("deviation", deviation.try_cast("long")), "steps", model)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as eight codes of sixteen entries each, with its error and that of its label."""
    usable = usable_vectors(_table(spark, source_dir, "embeddings"), "embedding", vector_codes.LARGEST_VALUE / 4096)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096).cast("int"))
    vectors = materialize(usable.select("vec_id", "label", steps.alias("steps")), "embedding-steps")
    first = [r["steps"] for r in vectors.orderBy("vec_id", "steps").limit(16).collect()]
    if not first:
        return vectors.select(
            "vec_id", F.lit("").alias("code"), *[F.lit(None).cast("long").alias(c) for c in ("error", "label_error")],
            F.lit("").alias("codebooks_sha256"),
        )
    books = vector_codes.learn_codebooks(vectors, "steps", np.array(first))
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.entries.ravel()).encode()).hexdigest()
    coded = materialize(vector_codes.encode_vectors(vectors, "steps", books).drop("steps"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them, and under word counts alone."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.fit_katz(docs.where(F.coalesce(~held_out, F.lit(True))))
    per_token = F.log10(F.lit(float(model.summary.tokens + model.summary.vocabulary + 1)))
    return language_model.score_texts(docs, "doc_id", model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("tokens") * per_token).alias("base_score"),
        "score",
    )
