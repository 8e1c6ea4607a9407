"""Byte-level BPE as an automaton: encode pre-split words by its arcs, decode by their labels.

After the merges are compiled, the state of the automaton is the last token read. Each merge
(a, b) -> c, applied in order, changes the arcs as a gadget does: the state after ``a`` loses the
arc ``b``; wherever ``a`` could be read, ``c`` can be read from then on if ``b`` could follow; and
the state after ``c`` takes over the arcs that the state after ``b`` has at that time. Exactly one
path then spells each word, the one that merging pair by pair would give. An arc's presence follows
from the merges of its two tokens alone, so arcs are worked out when first needed and kept.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import text_slices
from thermoflux.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Letters, contractions, digits, other signs, each with a leading space, and white space.
WORDS = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KEPT_WORDS = 300_000
KEPT_ARCS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in tokenizer files: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}


def arc_labels(file: dict) -> dict[int, bytes]:
    """The bytes that each token id of a tokenizer file spells."""
    letters, special = byte_letters(), {x["content"]: x["id"] for x in file["added_tokens"]}
    labels = {i: bytes(letters[x] for x in t) for t, i in file["model"]["vocab"].items() if t not in special}
    return labels | {i: t.encode() for t, i in special.items()}


def spelled(ids: list[int], labels: dict[int, bytes]) -> str:
    """The text that the labels of ``ids`` spell; bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""
    try:
        text = b"".join(map(labels.__getitem__, ids))
    except KeyError:
        text = b"".join(labels.get(x, b"") for x in ids)
    return text.decode("utf-8", "replace")


class MergeAutomaton(dict):
    """Maps a pre-split word to the packed ids on its path; holds a bounded number of words."""

    def __init__(self, tokenizer: str):
        super().__init__()
        file = json.loads(tokenizer)
        model = file["model"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.labels = labels = arc_labels(file)
        self.ids = {label: i for i, label in labels.items() if i not in self.special.values()}
        self.prefixes = {label[:n]: -1 for label in self.ids for n in range(1, len(label))} | self.ids
        self.merged, self.parts = {}, {}
        for time, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b = model["vocab"][a], model["vocab"][b]
            self.merged[a, b] = time
            self.parts[self.ids[labels[a] + labels[b]]] = (time, a, b)
        self.arcs: dict[int, bool] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read after ``state`` once all merges are applied."""
        key = state << 24 | token
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            found = self.arcs[key] = self._arc(state, token)
        return found

    def _arc(self, state: int, token: int) -> bool:
        until = len(self.merged)
        while self.merged.get((state, token), until) >= until:
            made, made_too = self.parts.get(state, (-1,)), self.parts.get(token, (-1,))
            if made[0] < 0 and made_too[0] < 0:
                return True
            if made[0] > made_too[0]:  # this state took its arcs over from its second part
                until, state = made[0], made[2]
            else:  # this arc came with its first part; the merge itself takes the leftmost pair
                until, token = made_too[0] + 1, made_too[1]
        return False

    def path(self, word: bytes) -> list[int]:
        """The only path that spells ``word``: longest arcs first, going back from dead ends, each met once."""
        path, left, dead, start, state, size = [], [], (), 0, -1, len(word)
        step, known = self.prefixes.get, self.arcs.get
        while start < size:
            ends, end = [], start + 1
            while end <= size and (token := step(word[start:end])) is not None:
                if token >= 0:
                    ends.append((token, end))
                end += 1
            while True:
                if ends:
                    token, end = ends.pop()
                    if end not in dead and (state < 0 or known(state << 24 | token) or self.has_arc(state, token)):
                        break
                    continue
                dead = dead or set()
                dead.add(start)
                path.pop()
                start, state, ends = left.pop()
            path.append(token)
            left.append((start, state, ends))
            start, state = end, token
        return path

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.path(word.encode())).tobytes()
        if len(word) < 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as packed 32-bit integers."""
        if self.split is None or not any(x in text for x in self.special):
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        return b"".join(np.int32(self.special[x]).tobytes() if x in self.special else b"".join(map(self.__getitem__, WORDS.findall(x)))
                        for x in self.split.split(text))


@lru_cache(maxsize=1)
def automaton(tokenizer: str) -> MergeAutomaton:
    """The automaton of a tokenizer file's text, once per Python process, so that later tasks know the words of earlier ones."""
    return MergeAutomaton(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """Text of a byte-level BPE tokenizer file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Ids and token ids of batches of ids and texts."""
    table = automaton(tokenizer)
    for batch in batches:
        for row, end, _, _ in text_slices(batch.column(1)):
            packed = [table.encode(x or "") for x in batch.column(1).slice(row, end - row).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row),
                                              pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))], ["doc_id", "ids"])
    pa.default_memory_pool().release_unused()


def _decoded(batches: Iterator[pa.RecordBatch], labels: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Batches of ids and token ids, with the texts that they spell."""
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            part = batch.slice(row, 500)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy())]).tolist()
            ids = part.column(1).flatten().to_numpy(zero_copy_only=False).tolist()
            texts = pa.array([spelled(ids[a:b], labels) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "text"])
    pa.default_memory_pool().release_unused()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``. Null and empty texts have no ids."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _encoded(batches, tokenizer), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids spell; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, arc_labels(json.loads(tokenizer))), "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """What :func:`decode_documents` gives for :func:`encode_documents`, with one Python process per task and one copy of the labels."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokenizer), automaton(tokenizer).labels), "doc_id long, ids array<int>, text string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every document; return its token count and SHA-256 digests of ids and decoded text."""
    decoded = encode_and_decode(docs, tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the corpus under the 50k byte-level vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"), read_tokenizer())
