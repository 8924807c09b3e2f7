"""The Katz model against a plain one over dictionaries; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from starloom.llm import queries
from starloom.llm.language_model import DISCOUNTED, fit_katz, score_texts, tokenize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = None


def _tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [END]


def _discounted(counts):
    n = Counter(counts.values())
    last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    kept = {}
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last < 1 else 0
        kept[r] = share if 0 < share < 1 else r / (r + 1)
    return {k: c * kept.get(c, 1) for k, c in counts.items()}


class Plain:
    """The same model, word by word."""

    def __init__(self, texts):
        streams = [[END, *_tokens(t)] for t in texts]
        self.counts = Counter(w for s in streams for w in s[1:])
        self.pairs = _discounted(Counter(p for s in streams for p in zip(s, s[1:])))
        self.total = sum(self.counts.values()) + 1
        self.words = {w: c / self.total for w, c in _discounted(self.counts).items()}
        self.unknown = 1 - sum(self.words.values())
        self.after = {}
        for before, word in self.pairs:
            self.after.setdefault(before, []).append(word)

    def chance(self, before, word):
        count, after = self.counts[before] + 1, self.after.get(before, [])
        if (before, word) in self.pairs:
            return self.pairs[before, word] / count
        left = 1 - sum(self.pairs[before, w] for w in after) / count
        return left / (1 - sum(self.words[w] for w in after)) * self.words.get(word, self.unknown)

    def score(self, text):
        tokens = _tokens(text)
        return sum(math.log10(self.chance(*pair)) for pair in zip([END, *tokens], tokens))


def _texts(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "the", "THE", "!", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    odd = ["", None, "   \t\n", "the " * 300, "x" * 5000, " the w1", "w1 w2 w1\x0bw2", "the"]
    return odd + [rng.choice([" ", "\n", "  "]).join(rng.choices(words, weights, k=rng.randrange(1, 40))) for _ in range(n)]


def test_tokens_are_the_words_of_each_text():
    texts = _texts(1, 200)
    hashes, places = tokenize(pa.array(["cut off", *texts]).slice(1))
    expected = [(i, w) for i, t in enumerate(texts) for w in _tokens(t)]
    assert places.tolist() == [i for i, _ in expected]
    names = {}
    assert all(names.setdefault(h, w) == w for h, (_, w) in zip(hashes.tolist(), expected))
    assert len(names) == len({w for _, w in expected})
    assert len(tokenize(pa.array([], pa.string()))[0]) == 0


@pytest.mark.parametrize("bucket_tokens", [10**6, 150])
def test_scores_equal_the_plain_model(spark, bucket_tokens):
    train, fresh = _texts(2, 150), [*_texts(3, 60), "never seen words w1 here", "w3 unseen the"]
    plain = Plain(train)
    chances = sum(plain.chance("the", w) for w in plain.counts) + plain.chance("the", "unseen")
    assert chances == pytest.approx(1)
    model = fit_katz(spark.createDataFrame([(t,) for t in train], "text string").repartition(4), bucket_tokens=bucket_tokens)
    docs = spark.createDataFrame(list(enumerate(fresh)), "id long, text string").repartition(3)
    found = {r["id"]: r for r in score_texts(docs, "id", model).collect()}
    assert len(found) == len(fresh)
    for i, text in enumerate(fresh):
        tokens = _tokens(text)
        assert (found[i]["tokens"], found[i]["known"]) == (len(tokens), sum(w in plain.counts for w in tokens))
        assert found[i]["logs"] == pytest.approx(sum(math.log10(plain.counts[w] + 1) for w in tokens))
        assert found[i]["score"] == pytest.approx(plain.score(text)), text


def test_shared_and_missing_keys_and_empty_tables(spark):
    rows = [("a", "one two"), ("a", "one"), (None, "two"), (None, None), ("b", None)]
    docs = spark.createDataFrame(rows, "id string, text string")
    model = fit_katz(docs)
    found = {r["id"]: r for r in score_texts(docs, "id", model).collect()}
    assert {k: r["tokens"] for k, r in found.items()} == {"a": 5, None: 3, "b": 1}
    assert score_texts(docs.where("false"), "id", model).count() == 0
    empty = {r["id"]: r["score"] for r in score_texts(docs, "id", fit_katz(docs.where("false"))).collect()}
    assert set(empty) == {"a", "b", None} and all(np.isfinite(v) for v in empty.values())


def test_document_probabilities(spark, data_dir):
    found = queries.text_probabilities(spark, f"{data_dir}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").toPandas()
    assert sorted(found["doc_id"]) == sorted(docs["doc_id"])
    texts = dict(zip(docs["doc_id"], docs["text"]))
    counts = Counter(w for r in found.itertuples() if not r.held_out for w in _tokens(texts[r.doc_id]))
    total = sum(counts.values())
    assert set(found["train_tokens"]) == {total}
    for r in found.itertuples():
        tokens = _tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert r.base_score == pytest.approx(base)
    held_out = found[found["held_out"]]
    assert held_out["score"].sum() > held_out["base_score"].sum()
