"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import SPACE, held_out, labelled_sample, map_texts, word_bounds, word_hashes
from thermoflux.sources.tables import read_table

MAX_LEARNED = 20_000
SHRINK = 0.1
FLOOR = 1e-3
_BYTES = np.arange(256)
CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, list(b".,;:'-")),  # sentence marks
    np.isin(_BYTES, list(b"!\"#$%&()*+/<=>?@[\\]^_`{|}~")),  # other signs
    _BYTES == 10,  # line ends
    SPACE,
]).astype(np.int32)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: logarithms of its size, mean word length, shares of byte classes, and how words repeat."""
    sizes = np.diff(offsets)
    words, first = word_hashes(data, offsets)
    starts, ends, _ = word_bounds(data, offsets)
    counts = np.diff(first)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / np.maximum(sizes, 1) for kind in CLASSES]
    signs = np.diff(np.concatenate([[0], np.cumsum(CLASSES[3][data[ends - 1]])])[first]) / np.maximum(counts, 1)
    letters = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[first]) / np.maximum(counts, 1)
    distinct, most = np.ones(len(counts)), np.ones(len(counts))
    for i in np.flatnonzero(counts):
        _, times = np.unique(words[first[i]: first[i + 1]], return_counts=True)
        distinct[i], most[i] = len(times) / counts[i], times.max() / counts[i]
    follow = np.concatenate([words[1:] == words[:-1], [False]]) if len(words) else np.zeros(0, bool)
    repeats = np.diff(np.concatenate([[0], np.cumsum(follow)])[first]) / np.maximum(counts, 1)
    ratios = np.log(np.stack([*shares, signs, distinct, most, np.clip(repeats, 0, 1)]) + 0.01)
    return np.vstack([np.log1p(sizes), np.log1p(letters), ratios]).T


def fit_quality(docs: DataFrame) -> dict:
    """Class means and cached Cholesky factors from documents with a 0/1 ``label``.

    Each covariance is drawn towards the pooled one and the diagonal. A label without documents
    leaves no model; every score is then one half.
    """
    tagged = docs.select(F.col("label").cast("long").alias("doc_id"), "text")
    rows = map_texts(tagged, lambda data, offsets: [statistics(data, offsets).tolist()], "values array<double>").toArrow()
    labels = rows["doc_id"].to_numpy()
    if not {0, 1} <= set(labels.tolist()):
        return {}
    values = np.array(rows["values"].to_pylist())
    middle, spread = values.mean(axis=0), values.std(axis=0) + FLOOR
    values = (values - middle) / spread
    parts = [values[labels == k] for k in (0, 1)]
    pooled = sum((x - x.mean(axis=0)).T @ (x - x.mean(axis=0)) for x in parts) / len(values)
    model = {"middle": middle, "spread": spread, "classes": []}
    for part in parts:
        own = (part - part.mean(axis=0)).T @ (part - part.mean(axis=0)) / len(part)
        share = SHRINK + (1 - SHRINK) * len(pooled) / (len(part) + len(pooled))
        mixed = (1 - share) * own + share * pooled
        factor = np.linalg.cholesky((1 - SHRINK) * mixed + SHRINK * np.diag(np.diag(mixed)) + FLOOR * np.eye(len(mixed)))
        model["classes"].append((part.mean(axis=0), np.linalg.inv(factor), np.log(np.diag(factor)).sum() - np.log(len(part) / len(values))))
    return model


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text; null texts count as empty."""

    def score(data: np.ndarray, offsets: np.ndarray) -> list:
        if not model:
            return [np.full(len(offsets) - 1, 0.5)]
        values = (statistics(data, offsets) - model["middle"]) / model["spread"]
        low, high = (-0.5 * (((values - mean) @ inverse.T) ** 2).sum(axis=1) - scale for mean, inverse, scale in model["classes"])
        return [1 / (1 + np.exp(np.clip((low - high) / values.shape[1], -50, 50)))]

    return map_texts(docs, score, "score double")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from a bounded sample of labels outside the held-out third."""
    docs, kept = read_table(spark, data_dir, "documents"), held_out(3, 1)
    model = fit_quality(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", kept, MAX_LEARNED))
    return score_quality(docs, model).select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
