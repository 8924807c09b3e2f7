"""Toxic passages as maximum-scoring segments of word log-odds.

Every word scores the log-odds of toxic against clean text, estimated with
Dirichlet priors that fall back from the word to ever shorter beginnings.  A
linear scan finds all maximal segments of a text.  How high segments reach by
chance in clean texts of a given length follows an extreme-value distribution;
the excess over it, summed over a text's significant segments, becomes its
score.  Chance and score are calibrated on texts whose own words did not
take part: each half of the sample is measured with what the other taught.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_CUTS = (7, 6, 5, 4)


@dataclass(frozen=True)
class Settings:
    """Limits of the fit.

    At most ``sample_rows`` labelled rows are used.  ``prior`` is the weight, in
    words, of the estimate for a shorter beginning; features seen less than
    ``least_count`` times are left to it.  Each word costs ``drift``, so that
    segments end.
    """

    sample_rows: int = 20_000
    prior: float = 10.0
    least_count: int = 4
    drift: float = 0.5


def features(word: str) -> list[str]:
    """The word, then its beginnings from long to short."""
    return [word, *[f"{word[:n]}*" for n in _CUTS if len(word) > n]]


class WordScores(dict):
    """Scores by word; words that were not learnt use their longest known beginning."""

    def __init__(self, known: dict[str, float], default: float, limit: int = 500_000):
        super().__init__()
        self.known, self.default, self.limit = known, default, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        found = next((self.known[f] for f in features(word) if f in self.known), self.default)
        self[word] = found
        return found


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, sum) with a positive sum, in linear time.

    Segments do not overlap; none can be made higher by growing or shrinking.
    """
    positive = scores > 0
    if not positive.any():
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]])))
    found: list[tuple[int, int, float, float]] = []  # start, end, sums before and after
    links: list[int] = []  # the nearest earlier segment with a lower sum before it
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high = float(total[start]), float(total[end])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = links[j]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high))
                links.append(j)
                break
            start, low = found[j][0], found[j][2]
            del found[j:], links[j:]
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the tail of chance scores, and the map from excess to probability."""

    known: dict[str, float] = field(repr=False)
    default: float
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def excess(self, segments: list[float], words: int) -> float:
        """How far segments rise above what clean texts of this length reach by chance."""
        chance = np.log(self.scale * max(words, 1))
        return float(sum(max(0.0, self.decay * s - chance) for s in segments))

    def probability(self, excess: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(excess) + self.offset))))


def _segments(text: str | None, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    words = _WORD.findall((text or "").lower())
    return len(words), maximal_segments(np.fromiter(map(scores.__getitem__, words), float, len(words)))


def _count_features(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in frames:
        counts = ((Counter(), Counter()), (Counter(), Counter()))
        for text, label, half in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            counts[half][label].update(_WORD.findall((text.as_py() or "").lower()))
        found: dict[tuple[str, int], list[int]] = {}
        for half, of_half in enumerate(counts):
            for label, words in enumerate(of_half):
                for word, n in words.items():
                    for name in features(word):
                        found.setdefault((name, half), [0, 0])[label] += n
        names, halves = zip(*found) if found else ((), ())
        clean, toxic = zip(*found.values()) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(halves, pa.int32()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
            names=["feature", "half", "clean", "toxic"],
        )


def _word_scores(counts: pd.DataFrame, how: Settings) -> tuple[dict[str, float], float]:
    """Log-odds of every feature, each with its shorter beginning as prior."""
    whole = counts[~counts["feature"].str.endswith("*")]
    clean, toxic = whole["clean"].sum() + 1.0, whole["toxic"].sum() + 1.0
    base = toxic / (clean + toxic)
    by_feature = {f: (c, t) for f, c, t in counts.itertuples(index=False) if c + t >= how.least_count}
    rate: dict[str, float] = {}
    # Short beginnings first, so that each feature finds its prior.
    for name in sorted(by_feature, key=lambda f: (not f.endswith("*"), len(f))):
        shorter = [f"{name[:n]}*" for n in _CUTS if n < len(name.rstrip("*"))]
        prior = next((rate[f] for f in shorter if f in rate), base)
        c, t = by_feature[name]
        rate[name] = (t + how.prior * prior) / (c + t + how.prior)
    odds = np.log(base / (1 - base))
    return {f: float(np.log(r / (1 - r)) - odds - how.drift) for f, r in rate.items()}, -how.drift


def _chance_tail(highest: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Decay and scale of P(highest >= x) = 1 - exp(-scale * words * exp(-decay * x)), by likelihood."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        weight = words * np.exp(-decay * highest)
        gap = 1 / decay - highest.mean() + (weight * highest).sum() / weight.sum()
        low, high = (decay, high) if gap > 0 else (low, decay)
    return decay, len(highest) / float((words * np.exp(-decay * highest)).sum())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit on one variable, lightly shrunk."""
    rows = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ weights))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        weights = weights - np.linalg.solve(bend, rows.T @ (p - y) + 0.1 * weights)
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", how: Settings = Settings()) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label`` (1: toxic); rows without a label are left out.

    The driver receives the counts of features and a few numbers for each
    text, both bounded by the sample.  Without both labels, every text scores 0.5.
    """
    # Equal texts fall into the same half.
    half = F.pmod(F.xxhash64(text), F.lit(2)).cast("int").alias("half")
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), half).where("label in (0, 1)")
    of_half = [F.sum(F.when(F.col("half") == h, F.col(c)).otherwise(0)).alias(f"{c}{h}") for h in (0, 1) for c in ("clean", "toxic")]
    counts = (
        rows.mapInArrow(_count_features, "feature string, half int, clean long, toxic long")
        .groupBy("feature").agg(*of_half)
        .where(F.col("clean0") + F.col("toxic0") + F.col("clean1") + F.col("toxic1") >= how.least_count)
        .toPandas()
    )

    def learn(*halves: int) -> tuple[dict[str, float], float]:
        sums = {c: sum(counts[f"{c}{h}"] for h in halves) for c in ("clean", "toxic")}
        return _word_scores(pd.DataFrame({"feature": counts["feature"], **sums}), how)

    known, default = learn(0, 1)
    by_half = [learn(1), learn(0)]

    def measure(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [WordScores(*learnt) for learnt in by_half]
        for batch in frames:
            found = [_segments(t.as_py(), scores[h]) for t, h in zip(batch.column(0), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in spans] for _, spans in found], pa.list_(pa.float64()))],
                names=["label", "words", "segments"],
            )

    seen = rows.mapInArrow(measure, "label int, words long, segments array<double>").toPandas()
    clean = seen[(seen["label"] == 0) & (seen["words"] > 0)]
    if clean.empty or (seen["label"] == 1).sum() == 0:
        return ToxicityModel(known, default, slope=0.0)
    highest = np.array([max(s, default=0.0) for s in clean["segments"]])
    decay, scale = _chance_tail(highest, clean["words"].to_numpy(float))
    model = ToxicityModel(known, default, decay, scale)
    excess = np.array([model.excess(list(s), n) for s, n in zip(seen["segments"], seen["words"])])
    slope, offset = _logistic(np.log1p(excess), seen["label"].to_numpy(float))
    return ToxicityModel(known, default, decay, scale, slope, offset)


def score_toxicity(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` and ``passages``: word positions and evidence of each significant segment.

    NULL and empty texts have no passages and get the score of a clean text.
    Every row gets one result; only ``key`` and ``text`` are read.
    """
    kind = df.schema[key].dataType.simpleString()
    shared = df.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        scores = WordScores(fitted.known, fitted.default)
        for batch in frames:
            results, passages = [], []
            for value in batch.column(1):
                words, segments = _segments(value.as_py(), scores)
                results.append(fitted.probability(fitted.excess([s for *_, s in segments], words)))
                passages.append([
                    {"start": a, "end": b, "evidence": e}
                    for a, b, s in segments if (e := fitted.excess([s], words)) > 0
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(results, pa.float64()), pa.array(passages, spans)], names=["key", "score", "passages"]
            )

    out = f"key {kind}, score double, passages array<struct<start:int,end:int,evidence:double>>"
    return df.select(key, text).mapInArrow(run, out).withColumnRenamed("key", key)
