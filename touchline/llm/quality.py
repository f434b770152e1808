"""Text quality by positive-unlabelled learning.

Only trusted good texts and unlabelled web texts are compared.  The classifier minimises
the non-negative unbiased risk: with the share of good texts in the web (the class prior)
known, the risk on bad texts is the risk on unlabelled texts less the good texts' part of
it, and that difference may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.held_out import sample_rank
from touchline.llm.text_arrays import bounded_slices, lower_ascii, text_bytes, words_of

SAMPLE_TEXTS = 6000
FEATURES = ("log_words", "mean_word", "spread_word", "distinct_words", "top_word", "repeated_neighbour", "short_words",
            "letters", "digits", "spaces", "full_stops", "commas", "capitals", "other_marks", "line_breaks", "marked_words",
            "distinct_lines", "other_script")


def _shares(texts: pa.Array) -> np.ndarray:
    """Share of byte kinds in each text; 9 columns."""
    raw, offsets = text_bytes(texts)
    kind = np.full(256, 6, np.uint8)  # other marks
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 5, 1, 8
    kind[[9, 11, 12, 13, 32]], kind[46], kind[44], kind[10] = 2, 3, 4, 7
    kinds = kind[raw]
    running = np.zeros((len(raw) + 1, 9), np.int32)
    for k in range(9):
        np.cumsum(kinds == k, out=running[1:, k])
    return (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(1, np.diff(offsets))[:, None]


def _distinct(owner: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per owner, the number of distinct codes and the count of the most frequent one."""
    keys, counts = np.unique(owner * (int(codes.max(initial=0)) + 1) + codes, return_counts=True)
    of = keys // (int(codes.max(initial=0)) + 1)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, of, counts)
    return np.bincount(of, minlength=n), most


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, from the whole text; null counts as empty."""
    out = [np.zeros((0, len(FEATURES)))]
    for a, b in bounded_slices(texts):
        part, n = texts[a:b], b - a
        words, offsets = words_of(part, lower_ascii())
        bounds = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        raw = np.frombuffer(words.buffers()[2], np.uint8) if len(words) else np.zeros(0, np.uint8)
        length, count = np.diff(bounds).astype(np.float64), np.diff(offsets)
        many = np.maximum(1, count)
        owner = np.repeat(np.arange(n), count)
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct, most = _distinct(owner, codes, n)
        last = raw[bounds[1:] - 1] if len(words) else raw
        marked = ~((last >= 97) & (last < 123) | (last >= 128) | (last >= 48) & (last < 58) | (last == 46) | (last == 44))
        again = np.zeros(len(codes), bool)
        again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        mean = lambda x: np.bincount(owner, x, n) / many
        average = mean(length)
        lines = np.array([len({*(s or "").split("\n")}) / ((s or "").count("\n") + 1) for s in part.to_pylist()])
        shares = _shares(part)
        out.append(np.column_stack([
            np.log1p(count), average, np.sqrt(np.maximum(0, mean(length ** 2) - average ** 2)), distinct / many, most / many,
            mean(again), mean(length <= 3), shares[:, :8], mean(marked), lines, shares[:, 8]]))
    return np.concatenate(out)


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the features and the weights of one hidden layer."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        w1, b1, w2, b2 = self.layers
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 800,
        rate: float = 0.01, seed: int = 0) -> QualityModel:
    """Minimise the non-negative PU risk under the logistic loss with Adam.

    When the estimated risk on bad texts falls below zero, the step goes against that part
    alone, which undoes over-fitting instead of rewarding it.
    """
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (np.clip((x - centre) / scale, -8, 8) for x in (positive, unlabelled))
    x, n_p = np.concatenate([p, u]), len(p)
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in params], [np.zeros_like(w) for w in params]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ params[0] + params[1])
        out = inner @ params[2] + params[3]
        good = 1 / (1 + np.exp(-out))
        as_bad = np.logaddexp(0, out)
        bad_risk = as_bad[n_p:].mean() - prior * as_bad[:n_p].mean()
        slope = np.concatenate([-prior * good[:n_p] / n_p, good[n_p:] / len(u)])  # of the risk on bad texts
        if bad_risk >= 0:
            slope[:n_p] += prior * (good[:n_p] - 1) / n_p
        else:
            slope = -slope
        back = np.outer(slope, params[2]) * (1 - inner ** 2)
        grads = [x.T @ back + 1e-4 * params[0], back.sum(axis=0), inner.T @ slope + 1e-4 * params[2], slope.sum(keepdims=True)]
        for w, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, tuple(params))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """A model from the texts labelled 1 in ``labels`` and unlabelled texts of ``docs``.

    About ``sample_texts`` of either kind are drawn by a hash of the id; only their feature
    rows reach the driver.  The class prior is estimated as the share of ones among the
    non-null labels, which are taken for a random sample.  Without any positive label every
    text scores about the prior.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(list(text_features(batch[1])), pa.list_(pa.float64()))], ["good", "x"])

    marked = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), (F.col(label_col) == 1).alias("good"))
    n_good, n_marked = marked.agg(F.count(F.when(F.col("good"), 1)), F.count("*")).first()
    n_docs = max(1, docs.count())
    prior = n_good / n_marked if n_marked else 0.5
    good = marked.filter("good").filter(sample_rank(F.col("__id")) < sample_texts / max(1, n_good))
    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("text"))
    drawn = texts.filter(1 - sample_rank(F.col("__doc")) <= sample_texts / n_docs)
    rows = texts.join(F.broadcast(good), F.col("__doc") == F.col("__id")).select("good", "text").unionByName(
        drawn.select(F.lit(False).alias("good"), "text"))
    table = rows.mapInArrow(features, "good boolean, x array<double>").toPandas()
    x = np.array(list(table.x), np.float64).reshape(len(table), len(FEATURES))
    good = table.good.to_numpy(bool)
    if not good.any() or good.all():
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), (
            np.zeros((len(FEATURES), 1)), np.zeros(1), np.zeros(1), np.log(np.array([prior + 1e-9]) / (1 - prior + 1e-9))))
    return fit(x[good], x[~good], prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column; null counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)), pa.float64())

    return score(text)
