"""Language of documents by error-correcting output codes over hashed character trigrams.

Each language has a codeword. Linear classifiers predict its bits one by one, and the language whose
codeword costs least, bits weighted by how reliable they proved, is chosen; a near tie is flagged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import LOWER, held_out, map_texts
from thermoflux.sources.tables import read_table

BINS = 4096
MAX_LEARNED = 3000
RIDGE = 0.02
BLOCK = 500
TIE = 0.05
UNDETERMINED = "und"
LETTER = np.where((np.arange(256) >= 97) & (np.arange(256) <= 122) | (np.arange(256) >= 128), np.arange(256), 32).astype(np.uint32)[LOWER]


def trigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the hashed trigram shares of every text; all but letters count as a space."""
    letters = LETTER[data]
    grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    bins = np.where(grams == 0x202020, BINS, (grams * np.uint32(2654435761)) >> np.uint32(20))
    rows = np.zeros((len(offsets) - 1, BINS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        rows[i] = np.bincount(bins[start: max(start, end - 2)], minlength=BINS + 1)[:BINS]
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    seen = np.concatenate([[0], np.cumsum(LETTER[data] < 128) - np.cumsum(LETTER[data] == 32)])[offsets]
    found = np.diff(seen) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[offsets[i]: offsets[i + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every split of up to seven languages, else random splits."""
    if languages <= 7:
        splits = [[1 if split >> k & 1 else -1 for split in range(1, 2 ** (languages - 1))] for k in range(languages)]
        return np.array(splits, np.float32).reshape(languages, -1)
    bits = 15 * math.ceil(math.log2(languages))
    return np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.float32), (languages, bits))


def fit_languages(docs: DataFrame, most: int = MAX_LEARNED) -> dict:
    """Learn bit classifiers from up to ``most`` documents with a language, as many of each as possible."""
    usable = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    languages = sorted(x.lang for x in usable.select("lang").distinct().collect())
    if not languages:
        return {"languages": []}
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", F.row_number().over(order).alias("nth")).where(F.col("nth") <= max(1, most // len(languages)))
    known = usable.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi").select(F.array_position(F.lit(languages), F.col("lang")).alias("doc_id"), "text")
    pack = lambda data, offsets: [[x.tobytes() for x in trigram_profiles(data, offsets).astype(np.float16)]]
    rows = map_texts(known, pack, "profile binary").toArrow()
    known, packed = rows["doc_id"].to_numpy(), rows["profile"].combine_chunks()
    del rows
    pa.default_memory_pool().release_unused()
    profiles = np.frombuffer(packed.buffers()[2], np.float16).reshape(-1, BINS)[: len(packed)]
    codes = codewords(len(languages))
    bits = codes[known - 1]
    near, ridge = _products(profiles), np.float32(RIDGE * len(profiles) / 100)
    near.flat[:: len(near) + 1] += ridge
    solved = _solved(near, bits).astype(np.float32)
    del near
    trust = 1 - np.minimum(((bits - ridge * solved) * bits < 0).mean(axis=0), 0.5)
    weights = sum(profiles[at: at + BLOCK].astype(np.float32).T @ solved[at: at + BLOCK] for at in range(0, len(profiles), BLOCK))
    return {"languages": languages, "codes": codes, "weights": weights.astype(np.float32), "trust": trust.astype(np.float32)}


def _products(profiles: np.ndarray) -> np.ndarray:
    """Inner products of all profiles, a block at a time, so that only two blocks are held in single precision."""
    found = np.empty((len(profiles), len(profiles)), np.float32)
    for at in range(0, len(profiles), BLOCK):
        rows = profiles[at: at + BLOCK].astype(np.float32)
        for to in range(0, at + 1, BLOCK):
            part = rows @ profiles[to: to + BLOCK].astype(np.float32).T
            found[at: at + BLOCK, to: to + BLOCK], found[to: to + BLOCK, at: at + BLOCK] = part, part.T
    return found


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a symmetric positive definite system by conjugate gradients, which need no second matrix to factorise."""
    found, left = np.zeros(right.shape), right.astype(float)
    step, error = left.copy(), (left ** 2).sum(axis=0)
    enough = 1e-14 * error
    while (error > enough).any():
        image = np.concatenate([matrix[at: at + BLOCK].astype(float) @ step for at in range(0, len(matrix), BLOCK)])
        length = error / np.maximum((step * image).sum(axis=0), np.finfo(float).tiny)
        found += length * step
        left -= length * image
        before, error = error, (left ** 2).sum(axis=0)
        step = left + step * (error / np.maximum(before, np.finfo(float).tiny))
    return found


def predict_languages(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    Null texts and texts without a letter are undetermined with score 0, as is everything when no
    language was learned. ``ambiguous`` marks texts whose best two codewords nearly tie.
    """
    names = np.array([*model["languages"], UNDETERMINED], object)

    def predict(data: np.ndarray, offsets: np.ndarray) -> list:
        count, known = len(offsets) - 1, len(names) - 1
        if not known:
            return [[UNDETERMINED] * count, np.zeros(count), np.zeros(count, bool)]
        margins = trigram_profiles(data, offsets) @ model["weights"]
        cost = np.log1p(np.exp(-4 * margins[:, None, :] * model["codes"][None])) @ model["trust"]
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        letters = has_letter(data, offsets)
        tied = letters & (ranked[:, -1] - ranked[:, -2] < TIE) if known > 1 else np.zeros(count, bool)
        return [names[np.where(letters, share.argmax(axis=1), known)].tolist(), np.where(letters, ranked[:, -1], 0).astype(float), tied]

    return map_texts(docs, predict, "lang_pred string, score double, ambiguous boolean")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is never learned from."""
    docs, kept = read_table(spark, data_dir, "documents"), held_out(4, 2)
    found = predict_languages(docs, fit_languages(docs.where(~kept)))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score", "ambiguous")
