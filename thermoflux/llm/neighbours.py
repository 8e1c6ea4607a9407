"""Approximate nearest neighbours by inner product, from a few stable projections and kd-trees.

Vectors are raised to one length by an extra coordinate, so that the largest inner product is the least
distance, and projected on a few Gaussian directions. A squared projected distance over the true one then
follows a chi-square law. A kd-tree cuts the projected space into cells; a query takes points in order of
projected distance and verifies them on the original vectors, until the law makes it unlikely that one
further out is nearer than those found.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflux.session import materialize
from thermoflux.sources.tables import read_table

NEAREST = 20
DIRECTIONS = 8
CERTAINTY = 0.98
SAMPLE = 4096
CELL_ROWS = 8192
QUERY_ROWS = 4096
LEAF = 256


def chi_square_limit(directions: int = DIRECTIONS, certainty: float = CERTAINTY) -> float:
    """The chi-square quantile of ``certainty`` by the Wilson-Hilferty formula."""
    share = 2 / (9 * directions)
    return directions * (1 - share + NormalDist().inv_cdf(certainty) * share**0.5) ** 3


def projected(vectors: np.ndarray, length: float, query: bool = False) -> np.ndarray:
    """Project vectors after making them all ``length`` long: points by a coordinate, queries by scale."""
    norms = (vectors**2).sum(axis=1)
    if query:
        raised = np.column_stack([vectors * (length / np.sqrt(norms))[:, None], np.zeros(len(vectors))])
    else:
        raised = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - norms, 0))])
    return raised @ np.random.Generator(np.random.PCG64(11)).standard_normal((raised.shape[1], DIRECTIONS))


def split_cells(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """A kd-tree with ``leaves`` cells, a power of two: axis and cut of each inner node, children of k at 2k+1 and 2k+2."""
    nodes, groups = [], [points]
    for _ in range(leaves - 1):
        group = groups.pop(0)
        axis = int(np.ptp(group, axis=0).argmax()) if len(group) else 0
        cut = float(np.median(group[:, axis])) if len(group) else 0.0
        nodes.append((axis, cut))
        groups += [group[group[:, axis] <= cut], group[group[:, axis] > cut]]
    return nodes


def cells_of(points: np.ndarray, nodes: list[tuple[int, float]]) -> np.ndarray:
    """The cell of each point."""
    at = np.zeros(len(points), np.int64)
    for _ in range((len(nodes) + 1).bit_length() - 1):
        axes, cuts = (np.array([node[k] for node in nodes])[at] for k in (0, 1))
        at = 2 * at + 1 + (points[np.arange(len(points)), axes.astype(np.int64)] > cuts)
    return at - len(nodes)


def _box_distance(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from queries to boxes."""
    away = np.maximum(np.maximum(low[None] - queries[:, None], queries[:, None] - high[None]), 0)
    return (away**2).sum(axis=2)


def _reach(scores: np.ndarray, norms: np.ndarray, length: float) -> np.ndarray:
    """Squared distance, at one length, of points with these inner products."""
    return 2 * length**2 - 2 * length * scores / norms


def search_cell(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, length: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``most`` points of one cell for each query: scores and ids, -inf where there are fewer.

    ``bound`` is an inner product that each query's result is known to reach. Leaves of the cell's own
    kd-tree are verified nearest first, until the chi-square test says that the rest may be left out.
    """
    near, far = projected(queries, length, True), projected(points, length)
    leaves = 1 << max(0, (len(points) // LEAF).bit_length())
    cells = cells_of(far, split_cells(far, leaves))
    parts = [part for part in (np.flatnonzero(cells == k) for k in range(leaves)) if len(part)]
    away = _box_distance(near, np.array([far[x].min(axis=0) for x in parts]), np.array([far[x].max(axis=0) for x in parts]))
    order, norms, limit = away.argsort(axis=1), np.sqrt((queries**2).sum(axis=1)), chi_square_limit()
    scores, found = np.full((len(queries), most), -np.inf), np.full((len(queries), most), np.iinfo(np.int64).max)
    live = np.arange(len(queries))
    for step in range(len(parts)):
        leaf = order[live, step]
        reach = _reach(np.maximum(scores[live, -1], bound[live]), norms[live], length)
        going = away[live, leaf] <= limit * np.maximum(reach, 0) + 1e-9
        live, leaf = live[going], leaf[going]
        for k in np.unique(leaf):
            some, part = live[leaf == k], parts[k]
            both = np.hstack([scores[some], queries[some] @ points[part].T])
            names = np.hstack([found[some], np.broadcast_to(ids[part], (len(some), len(part)))])
            best = np.lexsort((names, -both), axis=1)[:, :most]
            scores[some], found[some] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return scores, found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = NEAREST) -> DataFrame:
    """For each query its ``most`` nearest vectors by inner product, its own id left out.

    Both frames have ``vec_id`` and ``embedding``; other columns are not read. Vectors that are null, zero, or
    hold null or non-finite parts take no part, nor do those of another length than most have. Returns
    ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``. Equal vectors are searched once.
    The cells are fitted on up to SAMPLE distinct vectors; all vectors are indexed.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where("vec_id is not null").where(sound)
    usual = clean(vectors).groupBy(F.size("embedding").alias("parts")).count().orderBy(F.desc("count"), F.desc("parts")).first()
    parts = F.size("embedding") == (usual.parts if usual else 0)
    points, asked = clean(vectors).where(parts), clean(queries).where(parts)
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = materialize(points.withColumn("nth", nth).where(F.col("nth") <= most + 1)
                           .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    total = distinct.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    if not total[0]:
        return distinct.select(F.lit(0).cast("long").alias("query_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score"))
    length = float(total[1]) ** 0.5
    sample = _matrix(distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow()["embedding"])
    leaves = 1 << max(0, min(total[0] // CELL_ROWS, SAMPLE // 4)).bit_length()
    nodes = split_cells(projected(sample, length), leaves)
    shape = distinct.select("embedding", F.col("ids")[0].alias("id"))
    point = "id long, embedding array<float>, cell int"

    def place(batches):
        for batch in batches:
            table = pa.table(batch)
            far = projected(_matrix(table["embedding"]), length)
            yield from pa.table({"id": table["id"], "embedding": table["embedding"], "cell": pa.array(cells_of(far, nodes), pa.int32()),
                                 "far": pa.array(far.tolist(), pa.list_(pa.float64()))}).to_batches()

    placed = materialize(shape.select("id", "embedding").mapInArrow(place, point + ", far array<double>"))
    edges = [f(F.col("far")[k]).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(DIRECTIONS)]
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), *edges).orderBy("cell").collect()
    low, high = (np.array([[x[f"{f}{k}"] for k in range(DIRECTIONS)] for x in boxes]) for f in ("min", "max"))
    names = [x.cell for x in boxes]
    least = min(most + 1, len(sample))

    def visit(batches):
        for batch in batches:
            table = pa.table(batch)
            for at in range(0, len(table), 256):
                part = table.slice(at, 256)
                own = _matrix(part["embedding"])
                known = -np.partition(-(own @ sample.T), least - 1, axis=1)[:, least - 1]
                known = known if least > most else np.full(len(own), -length * np.sqrt((own**2).sum(axis=1)).max())
                reach = _reach(known, np.sqrt((own**2).sum(axis=1)), length)
                near = _box_distance(projected(own, length, True), low, high) <= chi_square_limit() * np.maximum(reach, 0)[:, None] + 1e-9
                cells = [[names[k] for k in np.flatnonzero(x)] for x in near]
                yield from pa.table({"id": part["id"], "embedding": part["embedding"], "bound": pa.array(known),
                                     "cells": pa.array(cells, pa.list_(pa.int32()))}).to_batches()

    wanted = asked.groupBy("embedding").agg(F.min("vec_id").alias("id")).select("id", "embedding")
    tiles = -(-wanted.count() // QUERY_ROWS)
    blocks = F.create_map(*(F.lit(int(v)) for x in boxes for v in (x.cell, -(-x.n // CELL_ROWS))))
    spread = placed.select("id", "embedding", "cell", F.pmod(F.xxhash64("id"), blocks[F.col("cell")]).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(tiles, 1) - 1))).alias("tile"))
    visits = (wanted.mapInArrow(visit, "id long, embedding array<float>, bound double, cells array<int>")
              .select("id", "embedding", "bound", F.pmod(F.xxhash64("id"), F.lit(max(tiles, 1))).cast("int").alias("tile"), F.explode("cells").alias("cell"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("cell")].cast("long") - 1))))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        scores, found = search_cell(_matrix(points["embedding"]), points["id"].to_numpy(), _matrix(queries["embedding"]), queries["bound"].to_numpy(), length, most + 1)
        real = np.isfinite(scores)
        return pa.table({"query": np.repeat(queries["id"].to_numpy(), real.sum(axis=1)), "id": found[real], "score": scores[real]})

    keys = ["cell", "block", "tile"]
    found = spread.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(search, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.join(distinct.select(F.col("ids")[0].alias("id"), "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= most + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found")))
    answers = wanted.join(found, F.col("id") == F.col("query")).select("embedding", "found")
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, most)
    return (asked.withColumnRenamed("vec_id", "query_id").join(answers, "embedding")
            .select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
