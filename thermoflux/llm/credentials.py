"""Credentials in documents: a keyword automaton finds where to look, anchored patterns and checksums decide.

Spans are in code points, end exclusive. Kinds, in the order used for equal starts:
``assign`` (a value of 8 or more characters assigned to a password-like name), ``access`` (cloud access
key ids), ``hex`` (32 or more lower-case hexadecimal digits), ``github`` and ``npm`` (tokens whose
embedded CRC-32 is right).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import text_slices
from thermoflux.sources.tables import read_table

KINDS = ("assign", "access", "hex", "github", "npm")
ANCHORED = {
    "assign": re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"(AKIA[A-Z0-9]+)"),
    "github": re.compile(rb"(gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(rb"(npm_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
LEAST = {"assign": 8, "access": 16, "github": 0, "npm": 0}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
HEX = re.compile(rb"[0-9a-f]{32,}")
DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(token: bytes) -> bool:
    """Whether the last six digits of a prefixed token are the base-62 CRC-32 of those before them."""
    body = token[token.index(b"_") + 1:]
    number, digits = zlib.crc32(body[:-6]), b""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = DIGITS[digit: digit + 1] + digits
    return digits == body[-6:]


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a UTF-8 text, leftmost and without overlap within a kind, by start and kind."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    ends = dict.fromkeys(ANCHORED, 0)
    for last, (kind, length) in _keywords().iter(text.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= ends[kind] and (m := ANCHORED[kind].match(text, start)):
            ends[kind] = m.end()
            if len(m[1]) >= LEAST[kind] and (kind not in ("github", "npm") or checksum_holds(m[1])):
                found.append((kind, start, m.end()))
    if found and not text.isascii():
        place = lambda at: len(text[:at].decode("utf-8", "ignore"))
        found = [(kind, place(start), place(end)) for kind, start, end in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every whole text; null texts count as empty."""
    spans = "array<struct<kind: string, start: int, end: int>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                data = data.tobytes()
                found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(data[offsets[i]: offsets[i + 1]])]
                         for i in range(end - row)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {spans}")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of the three base kinds, their digest, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x.kind.isin(*KINDS[:3]))
    return scan_secrets(docs).select("doc_id", *map(count, KINDS[:3]),
                                     F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return secret_digests(read_table(spark, data_dir, "documents"))
