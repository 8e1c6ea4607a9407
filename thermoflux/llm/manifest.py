"""Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

The documents of each language form a hash tree in the order of their ids, and the tops of these trees form
one more. A node is labelled with the interval of leaf ranks that it covers, so that its ancestors are the
nodes whose intervals contain its own, and its siblings cover what is left of its parent's interval. Trees
are built and proven in buckets of a few levels: first upwards, so that each level holds a fraction of the one
below, then downwards, where every bucket is joined with the one node above that contains it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermoflux.llm.ranks import numbered
from thermoflux.session import written

FANOUT = 2
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest gives with a proof; it equals the dataset's only if the document is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step.left, own, step.right).cast("binary"), 256))


def _height(total: int) -> int:
    height = 0
    while FANOUT**height < total:
        height += 1
    return height


def _levels_above(digests: list[str], count: int) -> list[list[str]]:
    """The digests of neighbouring nodes and of ``count`` levels above them."""
    levels = [digests]
    for _ in range(count):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i: i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _sibling_steps(low: np.ndarray, levels: list[list[str]], base: int) -> tuple[pa.Array, np.ndarray]:
    """What lies left and right of every node within its parent, and for each lowest node the steps that lead up."""
    left, right, paths = [], [], []
    for k, digests in enumerate(levels[:-1]):
        width = FANOUT ** (base + k)
        first = low[0] // width
        paths.append(len(left) + low // width - first)
        for i in range(len(digests)):
            start = (first + i) // FANOUT * FANOUT - first
            left.append("".join(digests[start: i]))
            right.append("".join(digests[i + 1: start + FANOUT]))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    return steps, np.array(paths, np.int64).reshape(len(levels) - 1, len(low)).T


def _rise(total: int, base: int, levels: int) -> int:
    """How many levels a tree has in the bucket of ``levels`` that starts at level ``base``."""
    return max(min(levels, _height(total) - base), 0)


def _bucket(top: int) -> Column:
    """The number of the interval at level ``top`` that contains a node."""
    return F.floor(F.col("low") / F.lit(FANOUT**top)).alias("bucket")


def _tops(nodes: DataFrame, base: int, levels: int) -> DataFrame:
    """The nodes at the top of every bucket whose lowest nodes are given."""

    def climb(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("low")
        top = _levels_above(rows["digest"].to_pylist(), _rise(rows["total"][0].as_py(), base, levels))[-1]
        return pa.table({"tree": rows["tree"][:1], "total": rows["total"][:1], "low": rows["low"][:1], "digest": pa.array(top, pa.string())})

    shape = "tree string, total long, low long, digest string"
    return nodes.select("tree", "total", "low", "digest").groupBy("tree", _bucket(base + levels)).applyInArrow(climb, shape)


def _proven(nodes: DataFrame, above: DataFrame, base: int, levels: int) -> DataFrame:
    """``nodes`` with their proofs, from the proofs of the nodes one bucket above."""
    kinds = StructType([x for x in nodes.schema if x.name not in ("subroot", "root", "proof")]).add("subroot", "string").add("root", "string")
    kinds = kinds.add(StructType.fromDDL(f"proof {STEPS}")[0])
    shape = to_arrow_schema(kinds)

    def attach(rows: pa.Table, parents: pa.Table) -> pa.Table:
        if not len(rows):
            return shape.empty_table()
        rows = rows.sort_by("low")
        low = rows["low"].to_numpy()
        steps, paths = _sibling_steps(low, _levels_above(rows["digest"].to_pylist(), _rise(rows["total"][0].as_py(), base, levels)), base)
        beyond = parents["proof"].combine_chunks().flatten()
        pool = pa.concat_arrays([steps, pa.StructArray.from_arrays([beyond.field(0), beyond.field(1)], ["left", "right"])])
        paths = np.hstack([paths, np.broadcast_to(np.arange(len(steps), len(pool)), (len(low), len(beyond)))])
        ends = np.arange(len(low) + 1, dtype=np.int32) * paths.shape[1]
        proofs = pa.ListArray.from_arrays(ends, pool.take(pa.array(paths.ravel())))
        same = lambda name: pa.array([parents[name][0].as_py()] * len(low), pa.string())
        columns = {name: rows[name] for name in shape.names[:-3]} | {"subroot": same("subroot"), "root": same("root"), "proof": proofs}
        return pa.table(columns).cast(shape)

    return nodes.groupBy("tree", _bucket(base + levels)).cogroup(above.groupBy("tree", _bucket(base + levels))).applyInArrow(attach, kinds)


def _climbed(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the foot of each bucket, from the leaves up; the last holds the top of every tree."""
    most = leaves.agg(F.max("total")).first()[0] or 1
    floors = [leaves]
    for base in range(0, max(_height(most), 1), levels):
        floors.append(written(_tops(floors[-1], base, levels), "merkle-nodes"))
    return floors


def _descended(floors: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs, given those of the tree tops."""
    for k in range(len(floors) - 2, -1, -1):
        tops = _proven(floors[k], tops, k * levels, levels)
    return tops


def merkle_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add to every leaf its ``subroot``, the ``root`` and its ``proof``.

    ``leaves`` has ``doc_id``, ``lang`` and the digest ``leaf``; further columns stay, except those named like the new
    ones or like the labels used inside (``tree``, ``rank``, ``total``, ``low``, ``digest``). The leaves of each lang
    stand in the order of doc_id, null first, equal ids in that of their digests. Every two neighbouring nodes are
    hashed into one until one is left, the subroot; a node left over is hashed alone. The subroots, null lang
    first, then bytewise, give the root in the same way. ``proof`` lists for each level the digests left and
    right of the path, from leaf to root. Repeated rows are leaves of their own. An empty table gives no rows.
    ``levels`` is the height of a bucket: a task holds FANOUT ** levels nodes at a time.
    """
    inner = ("tree", "rank", "total", "low", "digest", "subroot", "root", "proof")
    leaves = leaves.drop(*inner).withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")))
    ranked = numbered(leaves, "tree", ["doc_id", "leaf"]).withColumnRenamed("rank", "low").withColumn("digest", F.col("leaf"))
    floors = _climbed(written(ranked, "merkle-leaves"), levels)
    subroots = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = written(numbered(subroots, "tree", ["name"]).withColumnRenamed("rank", "low"), "merkle-subroots")
    upper = _climbed(subroots, levels)
    root = upper[-1].select("tree", "low", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof"))
    proven = _descended(upper, root, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("low"), F.col("digest").alias("subroot"), "root", "proof")
    return _descended(floors, proven, levels).drop("tree", "total", "low", "digest")


def document_leaves(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the ``leaf`` digest over all five columns of every document."""
    return docs.select("doc_id", "lang", leaf_digest(*map(F.col, FIELDS)).alias("leaf"))
