"""Shared beginnings of conversations, as the nodes of one trie over all of them.

Every task inserts its conversations, batch by batch, into a z-fast trie of its own: compacted nodes are hashed
at the two-fattest depth of their edge, so that the place where a conversation leaves the trie is found by a fat
binary search over its length. The edges are then expanded and the tries of all tasks merged by
grouping. A beginning that many conversations share is thus one row per task before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import mix
from thermoflux.session import written

TRIE_TURNS = 1 << 20
ID_BITS = 12
NODE = ("depth", "key", "check")


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class _Trie:
    """A z-fast trie over lists of prefix keys, the first of which is the same for all.

    Node k covers the depths above ``low[k]`` up to ``depth[k]`` of the conversation ``owner[k]``.
    """

    def __init__(self, owner: int, keys: list[int]):
        self.low, self.depth, self.owner, self.parent, self.paths = [-1], [0], [owner], [-1], [keys]
        self.handles: dict[int, int] = {}
        self.first: dict[int, int] = {}

    def _hang(self, node: int, low: int) -> None:
        """Let the edge of ``node`` start below depth ``low``."""
        keys = self.paths[node]
        self.low[node] = low
        self.first[keys[low + 1]] = node
        self.handles[keys[fattest(low, self.depth[node])]] = node

    def _new(self, low: int, depth: int, owner: int, keys: list[int], parent: int) -> int:
        for column, value in zip((self.low, self.depth, self.owner, self.parent, self.paths), (low, depth, owner, parent, keys), strict=True):
            column.append(value)
        self._hang(len(self.low) - 1, low)
        return len(self.low) - 1

    def insert(self, owner: int, keys: list[int]) -> int:
        """The node at which a conversation ends, made if there is none."""
        length, node, low = len(keys) - 1, 0, 0
        high = length
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.depth[found]
        while True:
            path, shared, most = self.paths[node], max(self.low[node], 0), min(self.depth[node], length)
            while shared < most:
                middle = (shared + most + 1) // 2
                shared, most = (middle, most) if keys[middle] == path[middle] else (shared, middle - 1)
            if shared < self.depth[node]:
                node = self._split(node, shared)
            if shared == length:
                return node
            below = self.first.get(keys[shared + 1])
            if below is None:
                return self._new(shared, length, owner, keys, node)
            node = below

    def _split(self, node: int, at: int) -> int:
        """Put a node at depth ``at`` into the edge of ``node``."""
        low, keys = self.low[node], self.paths[node]
        del self.handles[keys[fattest(low, self.depth[node])]]
        upper = self._new(low, at, self.owner[node], keys, self.parent[node])
        self.parent[node] = upper
        self._hang(node, at)
        return upper


def _expanded(trie: _Trie, ends: list[int], ids: np.ndarray, weights: np.ndarray, starts: np.ndarray, flat: list[np.ndarray]) -> pa.RecordBatch:
    """One row per depth of every edge, with the sums of its conversations' weights and their least id."""
    size = len(trie.low)
    least, total = np.full(size, np.iinfo(np.int64).max), np.zeros((size, weights.shape[1]), np.int64)
    np.minimum.at(least, ends, ids)
    np.add.at(total, ends, weights)
    for node in np.argsort(-np.array(trie.depth), kind="stable"):
        if node:
            parent = trie.parent[node]
            least[parent] = min(least[parent], least[node])
            total[parent] += total[node]
    low, depth = np.array(trie.low), np.array(trie.depth)
    count = depth - low
    node = np.repeat(np.arange(size), count)
    level = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count) + low[node] + 1
    at = starts[np.array(trie.owner)][node] + level
    keys, checks, sizes = flat
    root = level == 0
    columns = [level, keys[at], checks[at], pa.array(keys[at - 1], mask=root), pa.array(checks[at - 1], mask=root), sizes[at], least[node], *total[node].T]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], [str(k) for k in range(len(columns))])


def _merged(paths: DataFrame, weights: list[str], most: int) -> DataFrame:
    """The trie's nodes with the sums of ``weights`` over the conversations that pass through them."""
    names = [*NODE, "up_key", "up_check", "size", "least", *weights]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, turns = None, [], 0

        def emptied() -> pa.RecordBatch:
            ends, ids, sums, counts, *flat = (np.concatenate(x) for x in zip(*held, strict=True))
            rows = _expanded(trie, ends, ids, sums, np.cumsum(counts) - counts, flat)
            return rows.rename_columns(names)

        for batch in batches:
            table = pa.table(batch)
            flat = [table[name].combine_chunks().flatten().to_numpy() for name in ("keys", "checks", "sizes")]
            counts = np.diff(table["keys"].combine_chunks().offsets.to_numpy())
            owner, ends, at = sum(len(x[1]) for x in held), [], 0
            for k, n in enumerate(counts):
                keys = flat[0][at: at + n].tolist()
                trie = trie or _Trie(owner + k, keys)
                ends.append(trie.insert(owner + k, keys))
                at += n
            if ends:
                held.append((np.array(ends), table["conv_id"].to_numpy(), np.stack([table[x].to_numpy() for x in weights], axis=1), counts, *flat))
            turns += at
            if turns > most:
                yield emptied()
                trie, held, turns = None, [], 0
        if held:
            yield emptied()

    nodes = (paths.select("conv_id", "keys", "checks", "sizes", *weights)
             .mapInArrow(build, ", ".join(f"{name} long" for name in names)))
    once = [F.first(name).alias(name) for name in ("up_key", "up_check", "size")]
    return nodes.groupBy(*NODE).agg(*once, F.min("least").alias("least"), *(F.sum(name).alias(name) for name in weights))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's prefix keys, from the empty one on, and the bytes of the text that ends each prefix.

    A key is the exclusive or of hashes of the turns and their places. Two independent keys make up a name.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(7), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    listed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("x")).groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(listed, "conv_id", "left")
    listed = listed.select("conv_id", *(F.coalesce(F.col("x")[name], F.array().cast("array<long>")).alias(name) for name in ("a", "b", "size")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.table(batch)["a"].combine_chunks()
            counts = np.diff(ends.offsets.to_numpy())
            starts = np.cumsum(counts) - counts
            place = np.arange(counts.sum()) - np.repeat(starts, counts)
            offsets = np.concatenate([[0], np.cumsum(counts + 1)])
            at = np.arange(len(place)) + np.repeat(np.arange(len(counts)), counts) + 1
            columns = [batch.column(0)]
            for name in ("a", "b", "size"):
                values = pa.table(batch)[name].combine_chunks().flatten().to_numpy()
                if name != "size":
                    turn = mix(values.view(np.uint64) ^ mix(place.astype(np.uint64) + np.uint64(1)))
                    running = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(turn)])
                    values = (running[1:] ^ np.repeat(running[starts], counts)).view(np.int64)
                full = np.zeros(offsets[-1], np.int64)
                full[at] = values
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(full)))
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "keys", "checks", "sizes"])

    return listed.mapInArrow(hashed, "conv_id long, keys array<long>, checks array<long>, sizes array<long>")


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, ascending, of the conversations that end at a node.

    Ids are first joined in ranges of bounded length; the texts of a node are then hashed one after another.
    """
    last = [F.element_at(name, -1).alias(column) for name, column in (("keys", "key"), ("checks", "check"))]
    ends = paths.select("conv_id", (F.size("keys") - 1).cast("long").alias("depth"), *last)
    ranges = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*(batch.column(x).to_pylist() for x in (*NODE, "ids")), strict=True):
                if name == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    return (ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, key long, check long, ends_sha256 string"))


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)], [*NODE, "ends_sha256"])


def _sum_below(nodes: DataFrame, paths: DataFrame, values: dict[str, Column], most: int) -> DataFrame:
    """Sums of ``values`` over the subtree of every node.

    The nodes that share their least conversation form a chain down its path. Each chain's total is a weight of that
    conversation, so a second merge gives every node the totals of all chains that end below it; what
    its own chain holds above the node is taken off.
    """
    valued = nodes.select(*NODE, "least", *(value.alias(name) for name, value in values.items()))
    chains = valued.groupBy(F.col("least").alias("conv_id")).agg(*(F.sum(name).alias(name) for name in values))
    totals = _merged(paths.join(chains, "conv_id"), list(values), most).select(*NODE, *(F.col(name).alias(f"all_{name}") for name in values))
    above = Window.partitionBy("least").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (valued.select(*NODE, *(F.sum(name).over(above).alias(f"own_{name}") - F.col(name) for name in values)).toDF(*NODE, *(f"own_{name}" for name in values))
            .join(totals, list(NODE)).select(*NODE, *((F.col(f"all_{name}") - F.col(f"own_{name}")).alias(name) for name in values)))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, most: int = TRIE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns stand in the order of ``turn``, null
    first; turns of equal number in a fixed order by their hashes, repeated ones side by side. Null roles and
    texts count as empty, rows without conv_id are left out. ``conversations`` may name further ``conv_id`` without turns, which
    belong to the empty beginning. Returns ``conv_id`` (the least that begins so), ``depth`` in turns, ``parent_conv_id`` (null for
    the empty beginning), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (UTF-8 bytes of text that
    need not be stored or encoded again), and ``ends_sha256`` over the ids that end here. No turns and no ids give no rows.
    A task holds 24 bytes per turn of a conversation, never its texts, and empties its trie after ``most`` turns.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    paths = written(_paths(turns, ids), "conversation-paths")
    nodes = _merged(paths.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"], most)
    nodes = written(nodes, "prefix-nodes")
    parent = [F.col("depth") + 1, F.col("key"), F.col("check")]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_key").alias("key"), F.col("up_check").alias("check")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, list(NODE), "left").fillna(0, ["n_children"]), "prefix-tree")
    below = _sum_below(nodes, paths, {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}, most)
    parents = nodes.select(*(x.alias(name) for x, name in zip(parent, ("depth", "up_key", "up_check"), strict=True)), F.col("least").alias("parent_conv_id"))
    return (nodes.join(below, list(NODE)).join(_end_digests(paths), list(NODE), "left").join(parents, ["depth", "up_key", "up_check"], "left")
            .select(F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
