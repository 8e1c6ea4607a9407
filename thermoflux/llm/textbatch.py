"""Words and word shingles of Arrow text columns, as hash arrays over whole batches.

Texts are read from the Arrow buffers in slices of bounded size, so that a task's memory
does not depend on how many long documents stand next to each other. Words are maximal runs
without ASCII white space; A-Z count as a-z. Hashes are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240611))
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
PLACE_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(length, BASE, np.uint64), np.full(length, BASE_INVERSE, np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``slice_bytes``.

    Null texts count as empty. A text longer than the bound makes a slice of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more at the end)."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of a slice, and the first word's index per text."""
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    ups, downs = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * ups[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts]), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, text by text, and each text's first index (one more at the end).

    A text of fewer words has one shingle, its whole word sequence; a text without words none.
    """
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        runs += padded[k: k + len(words)] * PLACE_CODES[k]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        runs[first[i]] = (words[first[i]: first[i + 1]] * PLACE_CODES[: counts[i]]).sum(dtype=np.uint64)
    kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], kept)
    return mix(runs[at]), ends


def map_texts(docs: DataFrame, function: Callable[[np.ndarray, np.ndarray], list], columns: str) -> DataFrame:
    """``doc_id`` and the columns that ``function`` gives for the bytes and offsets of a slice of whole texts."""
    kinds = to_arrow_schema(StructType.fromDDL(f"doc_id long, {columns}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    *(pa.array(x, kind.type) for x, kind in zip(function(data, offsets), list(kinds)[1:], strict=True))], schema=kinds)
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {columns}")


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by a hash of its id; one without id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, kept: Column, most: int) -> DataFrame:
    """Up to ``most`` documents with a 0/1 label that may be learned from, chosen by a hash of the id."""
    chosen = (labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & ~kept)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
