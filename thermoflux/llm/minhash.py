"""Near-duplicate documents by one-permutation MinHash, every link confirmed on whole shingle sets.

One hash per shingle fills all bins of a signature; empty bins borrow from full ones by optimal densification.
Bands of bins put similar documents into common buckets, in which each is linked to one hub only, so that a
bucket gives a star and not its pairs. Links are confirmed on the sets. Where a bucket still holds documents of
several groups afterwards, parity bitmaps rule out nearly all pairs between these, and the rest is confirmed too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.components import connected_components
from thermoflux.llm.textbatch import PLACE_CODES, mix, shingle_hashes, text_slices, word_hashes
from thermoflux.session import written
from thermoflux.sources.tables import read_table

WIDTH = 3
PERCENT = 85
BANDS = 32
ROWS = 5
BINS = BANDS * ROWS
PAGE = 1024
EMPTY = np.uint64(2**64 - 1)
_DRAW = np.random.Generator(np.random.PCG64(977))
#: For every bin the order in which it asks the others for a value.
PROBES = np.array([_DRAW.permutation(BINS) for _ in range(BINS)]).T
SIGNED = "doc_id long, set_a long, set_b long, n_shingles long, bands array<long>, marks array<long>"


def signatures(owner: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """A row of BINS values for each of ``count`` sets that has a hash; ``owner`` tells whose each hash is."""
    bins = ((hashes >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
    values = np.full(count * BINS, EMPTY)
    np.minimum.at(values, owner * BINS + bins, mix(hashes))
    values = values.reshape(count, BINS)
    full = values != EMPTY
    open_rows = np.flatnonzero(full.any(axis=1) & ~full.all(axis=1))
    own, known = values[open_rows], full[open_rows]
    filled, wanting = own.copy(), ~known
    for asked in PROBES:
        rows = np.flatnonzero(wanting.any(axis=1))
        if not len(rows):
            break
        given = wanting[rows] & known[rows][:, asked]
        filled[rows] = np.where(given, own[rows][:, asked], filled[rows])
        wanting[rows] &= ~given
    values[open_rows] = filled
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band of a signature; equal keys mean equal bins of the same band."""
    bands = (values.reshape(len(values), BANDS, ROWS) * PLACE_CODES[:ROWS]).sum(axis=2, dtype=np.uint64)
    return mix(bands ^ mix(np.arange(1, BANDS + 1, dtype=np.uint64)))


def parity_marks(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with at least a bit per hash, in which each hash flips one; it can be folded to any shorter one."""
    words = 1 << max(2, int(len(hashes) - 1).bit_length() - 6)
    bits = hashes & np.uint64(64 * words - 1)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _own_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    hashes, first = shingle_hashes(*word_hashes(data, offsets), width)
    return [np.unique(hashes[first[i]: first[i + 1]]) for i in range(len(first) - 1)]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int64))


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Identity, size, band keys and bitmap of every document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = _own_sets(data, offsets, width)
                sizes = np.array([len(x) for x in sets])
                flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                names = np.array([(mix(x).sum(dtype=np.uint64), mix(x ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)) for x in sets], np.uint64).view(np.int64)
                bands = band_keys(signatures(owner, flat, len(sets))).view(np.int64)
                marks = [parity_marks(x) if len(x) else np.zeros(0, np.int64) for x in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(sizes, pa.int64()),
                    _lists(list(bands)), _lists(marks)], ["doc_id", "set_a", "set_b", "n_shingles", "bands", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and all shingle hashes of every document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), _lists(_own_sets(data, offsets, width))], ["doc_id", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, "doc_id long, keys array<long>")


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges whose two sets are similar enough."""
    sides = edges.join(sets.select(F.col("doc_id").alias("b"), F.col("keys").alias("other")), "b").join(sets.select(F.col("doc_id").alias("a"), "keys"), "a")
    both = sides.select("a", "b", (F.size("keys") + F.size("other")).alias("total"), F.explode(F.array(F.size(F.array_intersect("keys", "other")))).alias("both"))
    return both.where(F.col("both") * (100 + percent) >= F.col("total") * percent).select("a", "b")


def _folded(marks: list[np.ndarray], words: int) -> np.ndarray:
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in marks])


def _possible_pairs(percent: int):
    """The pairs of one tile, from different groups, whose bitmaps leave the threshold possible."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n")
        ids, sizes, groups, sides = (rows[name].to_numpy() for name in ("doc_id", "n", "component", "side"))
        lists = rows["marks"].combine_chunks()
        flat, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        marks = [flat[ends[i]: ends[i + 1]] for i in range(len(ids))]
        found, folded = [], np.zeros((0, 0), np.uint64)
        for i in range(len(ids) - 1):
            if folded.shape[1] != len(marks[i]):
                at, folded = i, _folded(marks[i:], len(marks[i]))
            last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
            rest = np.arange(i + 1, last)
            rest = rest[(groups[rest] != groups[i]) & ((sides[rest] != sides[i]) | (sides[i] == 0))]
            total = sizes[i] + sizes[rest]
            apart = np.bitwise_count(folded[rest - at] ^ folded[i - at]).sum(axis=1, dtype=np.int64)
            near = rest[(total - apart) // 2 * (100 + percent) >= percent * total]
            found.append(np.stack([np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])], axis=1))
        found = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return compare


def _links_between_groups(members: DataFrame, groups: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """Possible links inside buckets that still hold documents of several groups.

    Buckets with the same members are looked at once. Those of many members are cut into pages, of which every two meet.
    """
    own = members.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    own = written(own, "bucket-members")
    mixed = own.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("n > 2 and low != high").groupBy("n", "mark").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / PAGE).alias("pages"))
    placed = own.join(mixed, "key").withColumn("page", F.pmod(F.xxhash64("doc_id"), F.col("pages")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1))
    tiles = placed.withColumn("other", other).select(
        "key", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"), F.signum(F.col("page") - F.col("other")).cast("int").alias("side"), "doc_id", "component")
    return tiles.join(details, "doc_id").groupBy("key", "low", "high").applyInArrow(_possible_pairs(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Words are runs without ASCII white space, A-Z lower-cased.
    A text with fewer words has its whole sequence as one shingle; null and empty texts have none and no link.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id reachable over links) and ``kept``,
    true for the document that stands for its group. Equal ids count as one document in links; rows with a null id form
    none and are kept. Two documents at the threshold share no bucket with a chance of about one in a hundred million.
    """
    signed = written(_signed(docs, width), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = usable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("x"))
    first = written(first.select("set_a", "set_b", "x.doc_id", F.col("x.n_shingles").alias("n"), "x.bands"), "distinct-sets")
    rows = first.select("doc_id", "n", F.explode("bands").alias("key"))
    hubs = rows.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("hub"), F.count("*").alias("sharing")).where("sharing > 1")
    members = written(rows.join(hubs.drop("sharing"), "key"), "buckets")
    fits = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent
    edges = members.where((F.col("doc_id") != F.col("hub.doc_id")) & fits).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    shared = members.select("doc_id").distinct()
    sets = written(_whole_sets(docs.join(shared, "doc_id", "left_semi"), width), "shared-sets")
    stars = written(_confirmed(edges, sets, percent), "star-links")
    details = first.join(signed.select("doc_id", "set_a", "set_b", "marks"), ["doc_id", "set_a", "set_b"]).select("doc_id", "n", "marks")
    between = _links_between_groups(members.select("key", "doc_id"), connected_components(stars), details, percent)
    found = connected_components(stars.unionAll(written(_confirmed(between, sets, percent), "cross-links")))
    groups = first.select("set_a", "set_b", F.col("doc_id").alias("node")).join(found, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    linked = usable.select("doc_id", "set_a", "set_b", "n_shingles").join(groups, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus, and whether the document stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
