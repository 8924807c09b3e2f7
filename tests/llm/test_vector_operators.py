"""Whitening against a plain decomposition, vector codes against brute force; all vectors are made up."""

import hashlib

import numpy as np
import pytest
from starloom.llm import queries
from starloom.llm.vector_codes import Codebook, decode_vectors, encode_vectors, learn_codebooks
from starloom.llm.vectors import usable_vectors
from starloom.llm.whitening import fit_whitening, identity_error, whiten


def _frame(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(rows)], "id long, v array<double>").repartition(3)


def test_whitening_keeps_small_components_far_from_zero(spark):
    # Deviations from 1 down to 1e-7, around a million: their covariance would lose the small ones.
    scales = np.array([1.0, 1e-2, 1e-5, 1e-7]) * 1000
    rows = np.random.default_rng(3).normal(size=(400, 4)) * scales @ np.linalg.qr(np.random.default_rng(4).normal(size=(4, 4)))[0] + 1e6
    frame = _frame(spark, rows)
    model = fit_whitening(frame, "v")
    expected = np.linalg.svd(rows - rows.mean(0), compute_uv=False) ** 2 / len(rows)
    assert np.allclose(model.variances / expected, 1, atol=1e-3)
    assert identity_error(frame, "v", model) < 1e-4
    got = {r["id"]: r["whitened"] for r in whiten(frame, "v", model).collect()}
    values = np.array([got[i] for i in range(len(rows))])
    assert np.allclose(values.T @ values / len(rows), np.eye(4), atol=1e-4)


def test_whitening_of_rows_that_vary_in_few_directions(spark):
    base = np.arange(20.0)
    model = fit_whitening(_frame(spark, np.stack([base, 2 * base, np.ones(20), base % 3], 1)), "v")
    assert len(model.components) == 2
    for rows in ([[1, 2]], [[1, 2]] * 5):
        assert fit_whitening(_frame(spark, rows), "v") is None
    assert fit_whitening(_frame(spark, [[1, 2]]).where("false"), "v") is None


def test_usable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []), (7, [1.0]), (8, [3.0, 4.0])]
    frame = spark.createDataFrame(rows, "id long, v array<double>")
    assert {r["id"] for r in usable_vectors(frame, "v").collect()} == {1, 8}
    assert usable_vectors(frame.where("false"), "v").count() == 0


def test_nearest_entry_equals_brute_force_with_ties():
    rng = np.random.default_rng(5)
    for _ in range(30):
        entries, parts = rng.integers(-4, 5, (rng.integers(1, 17), 3)), rng.integers(-6, 7, (200, 3))
        chosen, distance = Codebook.of(entries).nearest(parts)
        every = ((parts[:, None] - entries[None]) ** 2).sum(-1)
        assert (chosen == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codes_of_repeated_rows_and_exact_round_trip(spark):
    rows = [[1, 2, 3, 4], [50, 60, 70, 80], [1, 2, 3, 4], [-9, -9, -9, -9]]
    frame = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "id long, v array<int>, code string")
    books = learn_codebooks(frame, "v", np.array([rows[0], rows[1], rows[3]]), parts=2, rounds=2)
    coded = decode_vectors(encode_vectors(frame, "v", books), books).orderBy("id").collect()
    assert [r["decoded"] for r in coded] == rows
    assert [r["error"] for r in coded] == [0] * 4 and coded[0]["code"] == coded[2]["code"]


@pytest.fixture(scope="module")
def odd_embeddings(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("vectors")
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=16)], i % 3 if i % 7 else None) for i in range(120)]
    rows += [(200, None, 1), (201, [float("nan")] * 16, 1), (202, [None] * 16, None), (203, rows[5][1], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/empty/embeddings.parquet")
    return str(folder)


def _entries(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    sound = [r for r in table if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    return sorted(sound, key=lambda r: r["vec_id"])


def test_whitened_embeddings(spark, odd_embeddings):
    kept = _entries(spark, odd_embeddings)
    steps = np.array([np.floor(64 * np.array(r["embedding"])).astype(np.int64) + 1_000_000 for r in kept])
    n, sums = len(steps), steps.sum(0)
    found = queries.whitened_vectors(spark, odd_embeddings).toPandas()
    assert found.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == n * 16 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviation = found.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert deviation.to_dict() == {r["vec_id"]: int(((n * x - sums) ** 2).sum()) for r, x in zip(kept, steps)}
    assert found.drop_duplicates("component")["explained"].sum() == pytest.approx(1)
    assert queries.whitened_vectors(spark, f"{odd_embeddings}/empty").count() == 0


def test_compressed_embeddings(spark, odd_embeddings):
    kept = _entries(spark, odd_embeddings)
    steps = np.array([np.floor(4096 * np.array(r["embedding"], dtype=float)).astype(np.int64) for r in kept])
    codes, errors, values = [], 0, []
    for k in range(8):
        part, entries = steps[:, 2 * k : 2 * k + 2], steps[:16, 2 * k : 2 * k + 2].copy()
        for last in [False] * 6 + [True]:
            distance = ((part[:, None] - entries[None]) ** 2).sum(-1)
            chosen = distance.argmin(1)
            for j in set(chosen.tolist()) if not last else ():
                entries[j] = part[chosen == j].sum(0) // (chosen == j).sum()
        codes.append([f"{c:02x}" for c in chosen])
        errors = errors + distance.min(1)
        values += entries.ravel().tolist()
    found = {r["vec_id"]: r for r in queries.compressed_vectors(spark, odd_embeddings).collect()}
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == {
        r["vec_id"]: ("".join(code), error) for r, code, error in zip(kept, zip(*codes), errors.tolist())
    }
    for label in (None, 0, 1, 2):
        same = [found[r["vec_id"]] for r in kept if r["label"] == label]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}
    assert {r["codebooks_sha256"] for r in found.values()} == {hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()}
    assert queries.compressed_vectors(spark, f"{odd_embeddings}/empty").count() == 0
