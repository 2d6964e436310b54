"""Text quality learnt from good examples and unlabelled text.

Only trusted good documents are known; the rest is a mixture of good and bad. The
classifier minimises the non-negative estimate of the risk: good examples weighed by
the share of good text in the mixture, plus what the unlabelled text costs as bad
after taking out the part that is good, which is never let below zero. That share
(the class prior) is estimated first, from the scores at which the unlabelled text
holds the fewest documents for each good example.

The features describe the form of a text, not its words: shares of kinds of
characters and words, repetition, lengths. Both samples it is fitted on are bounded;
scoring reads every text in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from runlens.llm.arrow import tidy
from runlens.llm.words import SPACE, mixed, word_blocks

#: Good examples, and as many unlabelled documents, that the classifier is fitted on at most.
SAMPLE = 20_000

KINDS = np.zeros(256, np.int8)
KINDS[48:58] = 1
KINDS[65:91] = 2
KINDS[97:123] = 3
KINDS[128:] = 4
KINDS[SPACE] = 5
FEATURES = 14


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; the last says how far the others can be relied on, by its number of words."""
    out = []
    for data, bounds, begins, hashes in word_blocks(texts, lower=False):
        rows = len(bounds) - 1
        kinds = KINDS[data]
        sizes = np.maximum(np.diff(bounds), 1)
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        of = np.searchsorted(bounds, begins, "right") - 1
        words = np.maximum(np.bincount(of, minlength=rows), 1)
        total = lambda flags: np.bincount(of, flags, rows)[:rows]
        spaces = np.concatenate([np.flatnonzero(kinds == 5), bounds[1:]])
        spaces.sort()
        ends = spaces[np.searchsorted(spaces, begins, "right")]
        lengths = ends - begins
        first, last = kinds[begins], kinds[ends - 1]
        repeats = np.zeros(len(of), bool)
        for back in (1, 2, 3):
            repeats[back:] |= (hashes[back:] == hashes[:-back]) & (of[back:] == of[:-back])
        seen = np.unique(hashes ^ mixed(of.astype(np.uint64)), return_index=True)[1]
        distinct = np.bincount(of[seen], minlength=rows)
        x = [count(kinds == k) / sizes for k in (0, 1, 2, 3, 4)]
        x += [total(last == 0) / words, total(first == 0) / words, total(first == 2) / words,
              total((first == 0) & (lengths == 1)) / words, total(lengths == 1) / words, total(repeats) / words,
              np.minimum(distinct / np.sqrt(words), 10) / 10, np.minimum(total(lengths) / words, 30) / 30,
              words / (words + 20)]
        out.append(np.stack(x, axis=1))
    return np.sqrt(np.concatenate(out)) if out else np.zeros((0, FEATURES))


@dataclass(frozen=True)
class Classifier:
    """Logistic model of standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        return _sigmoid(_standard(x, self.mean, self.scale) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((x - mean) / scale, -8, 8) * x[:, -1:] ** 2
    z[:, -1] = 1
    return z


def _descend(gradient, size: int, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixture: np.ndarray) -> float:
    """Share of good rows in ``mixture``: half of each tells the two apart, the other half is counted by that score."""
    both = np.concatenate([good[::2], mixture[::2]])
    is_good = np.arange(len(both)) < len(good[::2])
    balance = np.where(is_good, 0.5 / is_good.sum(), 0.5 / (~is_good).sum())
    w = _descend(lambda w: both.T @ (balance * (_sigmoid(both @ w) - is_good)) + 1e-3 * w, both.shape[1], 500)
    g, u = np.sort(good[1::2] @ w), np.sort(mixture[1::2] @ w)
    at = np.quantile(g, np.linspace(0, 0.95, 96))
    above_g, above_u = (1 - np.searchsorted(s, at, "left") / len(s) for s in (g, u))
    doubt = np.sqrt(np.log(40) / 2 / len(g)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + doubt) / np.maximum(above_g, 1e-9))
    return float(np.clip(above_u[best] / above_g[best], 0.05, 0.98))


def fit(good: np.ndarray, mixture: np.ndarray) -> Classifier:
    """Fit on the features of good documents and of unlabelled ones."""
    if len(good) < 4 or len(mixture) < 4:  # nothing to learn from: every text counts as good
        return Classifier(np.zeros(FEATURES), np.ones(FEATURES), np.array([0.0] * (FEATURES - 1) + [3]), 0.98)
    mean, scale = good.mean(0), np.maximum(good.std(0), 0.02)
    p, u = _standard(good, mean, scale), _standard(mixture, mean, scale)
    prior = estimate_prior(p, u)

    def gradient(w: np.ndarray) -> np.ndarray:
        on_p, on_u = _sigmoid(p @ w), _sigmoid(u @ w)
        cost = lambda s: -np.log(np.maximum(1 - s, 1e-12)).mean()
        as_good = prior * p.T @ (on_p - 1) / len(p)
        as_bad = u.T @ on_u / len(u) - prior * p.T @ on_p / len(p)
        if cost(on_u) - prior * cost(on_p) < 0:  # the estimate fell below zero: undo the overfit alone
            return -as_bad
        return as_good + as_bad + 1e-4 * w

    return Classifier(mean, scale, _descend(gradient, p.shape[1]), prior)


def _sampled(ids: DataFrame, size: int) -> DataFrame:
    """At most ``size`` ids, the same in every run."""
    return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def train(docs: DataFrame, good_ids: DataFrame, unlabelled_ids: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) whose ids are in samples of the two id tables."""
    chosen = _sampled(good_ids, sample).withColumn("good", F.lit(True)).unionByName(
        _sampled(unlabelled_ids, sample).withColumn("good", F.lit(False)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(
                    pa.list_(pa.float64()))], ["good", "x"])

    # Both samples have at most ``sample`` rows, so they are broadcast and their features fit the driver.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    rows = texts.mapInArrow(tidy(describe), "good boolean, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, FEATURES)
    is_good = np.array(rows["good"].to_pylist(), bool)
    order = np.lexsort(x.T)  # the order in which tasks end doesn't matter
    return fit(x[order][is_good[order]], x[order][~is_good[order]])


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely each ``text`` is good.

    Every row stays, an empty or null text scored as one without words. An own column
    of that name is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(classifier.score(features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(tidy(run), StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, classifier: Classifier, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classifier.score(features(batch.column("text"))) >= least))

    return docs.mapInArrow(tidy(run), docs.schema)
