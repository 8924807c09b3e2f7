"""A quality score learnt from trusted good texts and unlabelled web text.

No bad examples are needed.  The share of good texts among the unlabelled ones
is estimated first.  Then a logistic model minimises the non-negative unbiased
risk: the unlabelled texts' loss as negatives, less the part that the good
ones among them cause, which must not fall below zero.

One pass over the texts reduces each to a few numbers.  The fit runs over all
of them where they lie; each round returns sums whose size does not depend on
the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

_LETTER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _OTHER = range(7)


def _kinds() -> np.ndarray:
    """The kind of every character below 0x3000; those above count as letters."""
    table = np.full(0x3000, _OTHER, np.uint8)
    for code in range(len(table)):
        char = chr(code)
        if char.isupper():
            table[code] = _UPPER
        elif char.isalpha():
            table[code] = _LETTER
        elif char.isdigit():
            table[code] = _DIGIT
        elif char.isspace():
            table[code] = _SPACE
        elif char in ".,;:'\"()-":
            table[code] = _STOP
        elif char in "!?":
            table[code] = _MARK
    return table


def text_measures(text: str | None, kinds: np.ndarray) -> list[float]:
    """Shares between 0 and 1 that tell prose from junk, their roots, and a constant.

    Roots set rare signs apart from none.  An empty text has only zeros
    besides its length and the constant.
    """
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kind = np.where(codes < len(kinds), kinds[np.minimum(codes, len(kinds) - 1)], _LETTER)
    share = np.bincount(kind, minlength=7) / max(len(codes), 1)
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    ratios = [
        *share,
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(not any(map(str.isalnum, w)) for w in set(words)) / max(len(set(words)), 1) if words else 0.0,
        words.count("|") / n,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0,
        sum(line.rstrip()[-1] in ".!?\"'”»…" for line in lines) / max(len(lines), 1),
        min(len(text) / n / 20, 1.0),
    ]
    length = [1 / (1 + len(words) / 20), min(np.log1p(len(words)) / 10, 2.0)]
    return [*ratios, *np.sqrt(ratios), *length, 1.0]


def measure_texts(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``measures`` of each text."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _kinds()
        for batch in frames:
            found = [text_measures(t.as_py(), kinds) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.list_(pa.float32()))], names=[*keep, "measures"]
            )

    schema = df.select(*keep).schema.add("measures", ArrayType(FloatType()))
    return df.select(text, *keep).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, and the estimated share of good texts."""

    weights: np.ndarray
    prior: float


@dataclass(frozen=True)
class _Sums:
    """Means over one side of the data at given weights."""

    x: np.ndarray
    px: np.ndarray
    bend: np.ndarray
    loss: float


def _means(rows: DataFrame, weights: np.ndarray) -> tuple[_Sums, _Sums]:
    """Means over unlabelled and trusted rows: x, p x, p (1 - p) x x' and the loss as a negative."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in frames:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            z = np.clip(x @ weights, -30, 30)
            p = 1 / (1 + np.exp(-z))
            total = total + np.concatenate([
                np.concatenate([
                    [s.sum()], (x * s[:, None]).sum(0), (x * (s * p)[:, None]).sum(0),
                    ((x * (s * p * (1 - p))[:, None]).T @ x).ravel(), [(s * np.log1p(np.exp(z))).sum()],
                ])
                for s in (np.ones(len(x)), trusted.astype(float))
            ])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    sums = rows.select("measures", "trusted").mapInArrow(run, "sums array<double>")
    parts = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value")).orderBy("at").collect()
    d, sides = len(weights), []
    for side in np.array([v for _, v in parts]).reshape(2, -1):
        mean = side[1:] / max(side[0], 1.0)
        sides.append(_Sums(mean[:d], mean[d : 2 * d], mean[2 * d : -1].reshape(d, d), float(mean[-1])))
    return sides[0], sides[1]


def _step(weights: np.ndarray, slope: np.ndarray, bend: np.ndarray, ridge: float) -> np.ndarray:
    """A Newton step, no longer than leads the ridge to stay in charge."""
    shrink = ridge * np.eye(len(weights))
    return weights - np.linalg.solve(bend + shrink, slope + ridge * weights)


def good_share(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from both histograms of a score.

    Above any score, unlabelled texts are at least as frequent as the good
    ones among them; the tightest such bound is the estimate.  A margin for
    chance keeps thin tails from deciding.
    """
    p, u = trusted[::-1].cumsum(), unlabelled[::-1].cumsum()
    p_share, u_share = p / max(p[-1], 1), u / max(u[-1], 1)
    margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(max(p[-1], 1)) + 1 / np.sqrt(max(u[-1], 1)))
    usable = p_share > 0.05
    bound = (u_share + margin) / np.maximum(p_share, 1e-9)
    best = np.flatnonzero(usable)[np.argmin(bound[usable])]
    return float(np.clip(u_share[best] / p_share[best], 0.01, 0.99))


def fit_quality(rows: DataFrame, ridge: float = 1e-4, rounds: int = 10) -> QualityModel:
    """Fit on ``measures`` and ``trusted`` (true: known to be good; else unlabelled).

    All rows stand for unlabelled web text, trusted ones too, as their share
    is the one in the web.  Without trusted rows every text scores 0.5.
    """
    first = rows.agg(F.max(F.size("measures")), F.count_if("trusted")).first()
    if not first[1]:
        return QualityModel(np.zeros(first[0] or 1), 0.5)
    # Trusted against unlabelled texts: a score for estimating the prior.
    weights = np.zeros(first[0])
    for _ in range(5):
        u, p = _means(rows, weights)
        weights = _step(weights, u.px - (p.x - p.px), u.bend + p.bend, ridge)
    score = sum((F.get("measures", F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    # Bins of equal frequency among trusted texts.
    edges = rows.where("trusted").agg(F.percentile_approx(score, [i / 50 for i in range(1, 50)], 10_000)).first()[0]
    edges = sorted(set(edges))
    place = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= score))
    bins = rows.groupBy(place.alias("bin")).agg(F.count_if("trusted"), F.count(F.lit(1))).collect()
    held = np.zeros((2, len(edges) + 1))
    for at, good, every in bins:
        held[:, at] = good, every
    prior = good_share(held[0], held[1])

    weights, best, least = np.zeros(first[0]), np.zeros(first[0]), np.inf
    for _ in range(rounds):
        u, p = _means(rows, weights)
        rest = u.loss - prior * p.loss
        # The loss of a good text as a positive is its loss as a negative less its margin.
        risk = prior * (p.loss - p.x @ weights) + max(0.0, rest) + ridge * weights @ weights / 2
        if risk < least - 1e-7:
            best, least = weights, risk
        elif risk < least + 1e-7:
            break
        else:
            weights = (weights + best) / 2
            continue
        if rest >= 0:
            weights = _step(weights, u.px - prior * p.x, u.bend, ridge)
        else:
            weights = _step(weights, prior * (p.px - p.x), prior * p.bend, ridge)
    return QualityModel(best, prior)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``measures`` by ``score``, the probability that the text is good."""
    z = sum((F.get("measures", F.lit(i)) * float(w) for i, w in enumerate(model.weights)), F.lit(0.0))
    return measured.withColumn("score", 1 / (1 + F.exp(-z))).drop("measures")
