"""Benchmark passages in documents, by fingerprints of windows as long as each benchmark item.

Windows of an item's length are fingerprinted where the text shares a shingle with items of that
length; elsewhere the similarity is zero. Fingerprints within a Hamming radius of an item's are found
by blocks: when two differ in at most r bits, one of r + 1 blocks agrees. Candidates are then verified
by the exact weighted Jaccard similarity of their shingles. Rare shingles of the benchmark weigh more.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import map_texts, mix, shingle_hashes, word_hashes
from thermoflux.sources.tables import read_table

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 19
ITEMS_AT_ONCE = 20_000
BITS = np.arange(64, dtype=np.uint64)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """A row of 64 signs for each shingle."""
    return (mix(shingles)[:, None] >> BITS & np.uint64(1)).astype(np.float64) * 2 - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)


class ItemIndex:
    """Shingles, weights and fingerprints of benchmark items, by item length."""

    def __init__(self, ids: list[int], texts: list[str], width: int = WIDTH, radius: int = RADIUS):
        self.width, self.radius = width, radius
        self.cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
        self.items, uses = [], defaultdict(int)
        for item, text in zip(ids, texts, strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            words, first = word_hashes(data, np.array([0, len(data)]))
            shingles, _ = shingle_hashes(words, first, width)
            if len(shingles):
                self.items.append((item, len(words), shingles))
                for x in set(shingles.tolist()):
                    uses[x] += 1
        self.short = defaultdict(dict)
        for item, length, shingles in self.items:
            if 1 < length < width:
                self.short[length].setdefault(int(shingles[0]), []).append(item)
        self.known = np.array(sorted(uses), np.uint64)
        self.weights = np.array([1 / (1 + np.log(uses[int(x)])) for x in self.known])
        self.lengths = defaultdict(set)
        self.blocks = defaultdict(lambda: defaultdict(list))
        self.prints = []
        for at, (_, length, shingles) in enumerate(self.items):
            for x in shingles.tolist():
                self.lengths[x].add(length)
            self.prints.append(int(_fingerprint((_signs(shingles) * self.weigh(shingles)[:, None]).sum(axis=0)[None])[0]))
            for block in self._blocks(self.prints[-1]):
                self.blocks[length][block].append(at)

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weights of shingles; one that no item has weighs as much as one of a single item."""
        if not len(self.known):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], 1.0)

    def _blocks(self, value: int) -> list[tuple[int, int]]:
        return [(k, value >> low & (1 << high - low) - 1) for k, (low, high) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True))]

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weighted Jaccard similarity of two shingle lists as sets."""
        either = np.union1d(window, item)
        return float(self.weigh(np.intersect1d(window, item)).sum() / self.weigh(either).sum())

    def find(self, shingles: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """For each item in a text, the best similarity and the first word of its window."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        near = defaultdict(set)
        for hit in hits.tolist():
            for length in self.lengths[int(shingles[hit])]:
                near[length].add(hit)
        found: dict[int, tuple[float, int]] = {}
        for length, places in near.items():
            size = max(length - self.width + 1, 1)
            last = max(len(shingles) - size, 0)
            places = np.array(sorted(places))
            opened = np.bincount(np.maximum(places - size + 1, 0), minlength=len(shingles) + 1)
            closed = np.bincount(places + 1, minlength=len(shingles) + 1)[: len(opened)]
            starts = np.flatnonzero(np.cumsum(opened - closed)[: last + 1])
            for some in np.array_split(starts, len(starts) // 4096 + 1):
                if not len(some):
                    continue
                low, high = int(some[0]), min(int(some[-1]) + size, len(shingles))
                part = shingles[low:high]
                sums = np.vstack([np.zeros(64), np.cumsum(_signs(part) * self.weigh(part)[:, None], axis=0)])
                prints = _fingerprint(sums[np.minimum(some - low + size, len(part))] - sums[some - low])
                for start, value in zip(some.tolist(), prints.tolist(), strict=True):
                    close = {x for block in self._blocks(value) for x in self.blocks[length].get(block, ())}
                    for x in close:
                        if (value ^ self.prints[x]).bit_count() <= self.radius:
                            score = self.similarity(shingles[start: start + size], self.items[x][2])
                            if score >= least and score > found.get(self.items[x][0], (0.0, 0))[0]:
                                found[self.items[x][0]] = (score, start)
        return found


    def find_short(self, words: np.ndarray, first: np.ndarray) -> dict[int, dict[int, int]]:
        """For each text with items shorter than a shingle, these and the first word where each occurs."""
        found: dict[int, dict[int, int]] = defaultdict(dict)
        for length, items in self.short.items():
            runs, ends = shingle_hashes(words, first, length)
            hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            for hit, text in zip(hits.tolist(), (np.searchsorted(ends, hits, "right") - 1).tolist(), strict=True):
                for item in items[int(runs[hit])]:
                    found[text].setdefault(item, hit - int(ends[text]))
        return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, or a near copy of one, anywhere in their text.

    Returns a row per document row and item: ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` of the
    best window. Documents without any are absent; so are null and empty texts on either side. Items of
    two to four words must occur word for word; one of a single word is no passage and matches only a text that is just it. A benchmark of more than ITEMS_AT_ONCE items
    is searched in parts, each in a pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = [_search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k), least) for k in range(parts)]
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionAll(part)
    return whole


def _search(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    ids, texts = [x.item_id for x in rows], [x.text for x in rows]
    kept: list[ItemIndex] = []

    def search(data: np.ndarray, offsets: np.ndarray) -> list:
        if not kept:
            kept.append(ItemIndex(ids, texts))
        index = kept[0]
        words, first = word_hashes(data, offsets)
        shingles, ends = shingle_hashes(words, first, index.width)
        out: list[list] = [[] for _ in range(len(offsets) - 1)]
        if len(index.known) and len(shingles):
            at = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
            hits = np.flatnonzero(index.known[at] == shingles)
            for i in np.unique(np.searchsorted(ends, hits, "right") - 1).tolist():
                best = index.find(shingles[ends[i]: ends[i + 1]], least)
                out[i] = [{"item_id": item, "similarity": score, "first_word": start} for item, (score, start) in sorted(best.items())]
        for i, starts in index.find_short(words, first).items():
            known = {x["item_id"] for x in out[i]}
            out[i] += [{"item_id": item, "similarity": 1.0, "first_word": start} for item, start in sorted(starts.items()) if item not in known]
        return [out]

    found = map_texts(docs, search, "found array<struct<item_id: long, similarity: double, first_word: long>>")
    return found.select("doc_id", F.inline("found"))


def corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
