"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column, stored

logger = logging.getLogger(__name__)

#: Points of a shard, about: each has a graph of its own, which one task builds or searches.
SHARD = 20_000
#: Vectors compared with each other to begin the graph, at most.
BLOCK = 1000
#: Points or queries that a task works on at once.
BATCH = 64
#: Queries that a task gets with a shard, about.
ASKED = 50_000
#: Queries, chosen by hash, that are also compared with every vector to see what the search misses.
PROBES = 200
#: Share of those queries' true neighbours that the search has to find.
RECALL = 0.95


def _nearest(rows: np.ndarray, others: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``others`` of each row's ``degree`` nearest, nearest first, and the squared distances."""
    far = (rows ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * rows @ others.T
    best = np.argpartition(far, min(degree, len(others) - 1), axis=1)[:, :degree]
    far = np.take_along_axis(far, best, 1)
    order = np.argsort(far, axis=1)
    return np.take_along_axis(best, order, 1), np.take_along_axis(far, order, 1)


def _closest(near: np.ndarray, far: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``degree`` nearest different ones of each row, nearest first; -1 where there are fewer."""
    order = np.argsort(near, axis=1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    order = np.argpartition(far, min(degree, far.shape[1]) - 1, axis=1)[:, :degree]
    order = np.take_along_axis(order, np.argsort(np.take_along_axis(far, order, 1), axis=1), 1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    return np.where(np.isfinite(far), near, -1), far


def _links(near: np.ndarray, degree: int) -> np.ndarray:
    """Each point's neighbours, and the ``degree`` points that rank it highest among theirs; -1 where there are fewer."""
    point, rank = np.nonzero(near >= 0)
    other = near[point, rank]
    order = np.lexsort((rank, other))
    point, other = point[order], other[order]
    place = np.arange(len(other)) - np.searchsorted(other, other)
    back = np.full((len(near), degree), -1)
    back[other[place < degree], place[place < degree]] = point[place < degree]
    return np.hstack([near, back])


def _descend(x: np.ndarray, degree: int, follow: int, trees: int, rounds: int) -> np.ndarray:
    """Positions of each vector's ``degree`` nearest others found by NN-descent, nearest first."""
    rng, own = np.random.default_rng(len(x)), np.arange(len(x))[:, None]
    near, far = np.full((len(x), 1), -1), np.full((len(x), 1), np.inf)
    for _ in range(trees):
        blocks = [own[:, 0]]
        while len(blocks[0]) > BLOCK:
            along = x @ rng.normal(size=x.shape[1])
            blocks = [half for b in blocks for half in np.array_split(b[np.argsort(along[b])], 2)]
        first, apart = np.full((len(x), degree + 1), -1), np.full((len(x), degree + 1), np.inf)
        for b in blocks:
            best, distance = _nearest(x[b], x[b], degree + 1)
            first[b, :best.shape[1]], apart[b, :best.shape[1]] = b[best], distance
        apart[first == own] = np.inf
        near, far = _closest(np.hstack([near, first]), np.hstack([far, apart]), degree)
    squares = (x ** 2).sum(1)
    for _ in range(rounds):
        around = _links(near[:, :follow], follow)
        for at in range(0, len(x), BATCH):
            mine = slice(at, at + BATCH)
            reach = np.where(around[mine, :, None] >= 0, around[around[mine]], -1).reshape(len(own[mine]), -1)
            apart = squares[reach] + squares[mine, None] - 2 * np.matmul(x[reach], x[mine, :, None])[:, :, 0]
            apart[(reach < 0) | (reach == own[mine])] = np.inf
            near[mine], far[mine] = _closest(np.hstack([near[mine], reach]), np.hstack([far[mine], apart]), near.shape[1])
    return near


def _search(x: np.ndarray, around: np.ndarray, targets: np.ndarray, own: np.ndarray, beam: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` nearest points that greedy search meets for each target, and their distances (infinite where there are fewer).

    A target enters the graph at its ``own`` point, if that is not -1, and at the nearest of some spread over the shard, more
    for a wider beam.  Each step looks at the neighbours of the nearest points in the beam, the ``beam`` nearest met
    so far, until all of those have been looked at.  ``around`` has ``len(x)`` for no neighbour, and a last row of these.
    """
    none = len(x)  # stands for no point; every target has met it
    first = np.arange(len(targets))[:, None] * (none + 1)  # of each target's places in ``met``
    spread = np.arange(0, len(x), max(4, len(x) // (4 * beam)))
    ids = np.hstack([own[:, None], spread[_nearest(targets, x[spread], 16)[0]]])
    ids[:, 1:][ids[:, 1:] == own[:, None]] = -1
    far = np.where(ids >= 0, ((x[ids] - targets[:, None]) ** 2).sum(2), np.inf)
    met = np.zeros(len(targets) * (none + 1), np.int32)
    met[first + np.where(ids >= 0, ids, none)] = met[first + none] = 1
    ahead = far.copy()  # infinite for points whose neighbours have been looked at
    while np.isfinite(ahead).any():
        best = np.argpartition(ahead, min(8, ahead.shape[1]) - 1, axis=1)[:, :8]
        looked = np.where(np.isfinite(np.take_along_axis(ahead, best, 1)), np.take_along_axis(ids, best, 1), none)
        np.put_along_axis(ahead, best, np.inf, 1)
        reached = (around[looked].reshape(len(targets), -1) + first).ravel()
        reached = reached[met[reached] == 0]
        turn = np.arange(1, len(reached) + 1, dtype=np.int32)
        met[reached] = turn
        row, point = np.divmod(reached[met[reached] == turn], none + 1)  # a point reached twice counts once
        place = np.arange(len(row)) - np.searchsorted(row, row)
        apart = x[point] - targets[row]
        more = np.full((len(targets), place.max(initial=-1) + 1), -1)
        distance = np.full(more.shape, np.inf)
        more[row, place], distance[row, place] = point, np.einsum("ij,ij->i", apart, apart)
        ids, far, ahead = np.hstack([ids, more]), np.hstack([far, distance]), np.hstack([ahead, distance])
        if far.shape[1] > beam:
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, ahead = (np.take_along_axis(a, best, 1) for a in (ids, far, ahead))
    best = np.lexsort((ids, far), axis=1)[:, :k]
    return np.take_along_axis(ids, best, 1), np.sqrt(np.take_along_axis(far, best, 1))


def distinct_vectors(vectors: DataFrame, copies: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``point`` (smallest id), ``vector`` and ``ids`` (the ``copies`` smallest) of each distinct vector.

    Null and zero vectors, and those holding a null, NaN or infinity, are left out.
    """
    vector, name = column(vector_col), column(id_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(name.isNotNull() & F.coalesce(sound, F.lit(False))).select(name.alias("id"), vector.alias("vector")).withColumn("same", F.xxhash64("vector"))
    first = rows.distinct().withColumn("place", F.row_number().over(Window.partitionBy("same").orderBy("id"))).where(F.col("place") <= copies)
    return first.groupBy("same").agg(F.min("id").alias("point"), F.min_by("vector", "id").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def neighbour_graph(points: DataFrame, degree: int = 32, follow: int = 12, trees: int = 3, rounds: int = 2) -> DataFrame:
    """``shard``, ``point``, ``vector``, ``place`` in the shard and ``near``, the places of its ``degree`` nearest others found there.

    Points are dealt into shards of about ``SHARD`` by hash, and each shard gets a graph of its own.  There, random planes at
    medians split the points into blocks, ``trees`` times; the nearest in its blocks are a point's first neighbours.
    Each round joins the graph's ``follow`` nearest links into and out of each point with themselves, and keeps the
    nearest ``degree`` among the neighbours of neighbours and those known before.
    """
    shards = max(1, round(points.count() / SHARD))

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("point")
        near = _descend(_matrix(part["vector"]), degree, follow, trees, rounds)
        ends = np.concatenate([[0], np.cumsum((near >= 0).sum(1))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[near >= 0], pa.int32()))
        return part.append_column("place", pa.array(np.arange(len(near)), pa.int32())).append_column("near", lists)

    dealt = points.select(F.pmod(F.xxhash64("point"), F.lit(shards)).alias("shard"), F.col("point").cast("long").alias("point"), "vector")
    kind = points.schema["vector"].dataType.simpleString()
    return stored(dealt.groupBy("shard").applyInArrow(build, f"shard long, point long, vector {kind}, place int, near array<int>"), "neighbours")


def true_neighbours(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query`` and ``point`` for the ``k`` nearest others of each query, which is compared with every point.

    ``queries`` holds ``query``, ``target`` (its vector) and ``point``, itself.  All of it goes to each task, so it has to be small.
    """
    asked = queries.select("query", "target", "point").toPandas()
    names, own = asked["query"].to_numpy(np.int64), asked["point"].to_numpy(np.int64)[:, None]
    targets = np.stack(asked["target"]).astype(np.float64) if len(asked) else np.zeros((0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, far = np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0))
        for batch in batches:
            for at in range(0, len(batch) if len(names) else 0, BLOCK):
                part = batch.slice(at, BLOCK)
                near, apart = _nearest(targets, np.stack(part.column(1).to_numpy(zero_copy_only=False)).astype(np.float64), k + 1)
                near = part.column(0).to_numpy()[near]
                ids, far = np.hstack([ids, near]), np.hstack([far, np.where(near == own, np.inf, apart)])
                order = np.argsort(far, axis=1)[:, :k]
                ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        known = np.isfinite(far)
        yield pa.record_batch([pa.array(np.repeat(names, known.sum(1))), pa.array(ids[known]), pa.array(far[known])], names=["query", "point", "far"])

    found = points.select("point", "vector").mapInArrow(run, "query long, point long, far double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("far", "point"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "point")


def _met(part: pa.Table, asked: pa.Table, beams: Iterable[int], k: int, degree: int) -> Iterator[pa.Table]:
    """``query``, ``point`` and ``far`` for the ``k`` points of a shard that are nearest to each query asked, as found with each beam."""
    part = part.sort_by("place")
    ids, x, near = part["point"].to_numpy(), _matrix(part["vector"]), part["near"].combine_chunks()
    lengths = near.value_lengths().to_numpy()
    places = np.full((len(ids), lengths.max()), -1)
    places[np.arange(lengths.max()) < lengths[:, None]] = near.flatten().to_numpy()
    around = np.pad(_links(places, degree), ((0, 1), (0, 0)), constant_values=-1)
    around[around < 0] = len(x)
    queries, targets, own = asked["query"].to_numpy(), _matrix(asked["target"]), asked["point"].to_numpy()
    at = np.searchsorted(ids, own).clip(max=len(ids) - 1)
    own = np.where(ids[at] == own, at, -1)
    for beam in beams:
        out = [pa.schema([("query", pa.int64()), ("point", pa.int64()), ("far", pa.float64())]).empty_table()]
        for start in range(0, len(queries), BATCH):
            some = slice(start, start + BATCH)
            best, far = _search(x, around, targets[some], own[some], beam, k)
            known = np.isfinite(far)
            out.append(pa.table({"query": np.repeat(queries[some], known.sum(1)), "point": ids[best[known]], "far": far[known]}))
        yield pa.concat_tables(out)


def search_graph(graph: DataFrame, points: DataFrame, starts: DataFrame, k: int = 10, beam: int = 200, degree: int = 32) -> DataFrame:
    """``query``, ``point`` and ``far``, the Euclidean distance, for the ``k`` + 1 nearest points that greedy search meets in each shard.

    ``starts`` holds ``query``, ``target`` (its vector) and ``point``, where it enters its own shard: the query itself.
    Links are followed out of each point and into it, from the ``degree`` points that rank it highest.

    The more points there are, the more true neighbours a beam of one width misses.  So the ``k`` nearest of ``PROBES`` queries
    are also sought among all points, and the beam is widened by half until it finds ``RECALL`` of them.
    """
    chosen = stored(starts.orderBy(F.xxhash64("query")).limit(PROBES), "probes")
    true = {(r["query"], r["point"]) for r in true_neighbours(points, chosen, k).collect()}
    probes = chosen.select("query", "target", "point").toArrow()

    def widen(part: pa.Table) -> pa.Table:
        points_here = set(part["point"].to_pylist())
        here = {(q, p) for q, p in true if p in points_here}
        widths, found = [beam], []
        while widths[-1] < len(part):
            widths.append(widths[-1] * 3 // 2 + 1)
        for met in _met(part, probes, widths, k + 1, degree):
            found.append(len(here & set(zip(met["query"].to_pylist(), met["point"].to_pylist()))))
            if found[-1] >= RECALL * len(here):
                break
        return pa.table({"shard": [part["shard"][0].as_py()] * len(found), "beam": widths[:len(found)], "found": found})

    tried, found = graph.groupBy("shard").applyInArrow(widen, "shard long, beam long, found long").collect(), {}
    for beam in sorted({r["beam"] for r in tried}):
        found |= {r["shard"]: r["found"] for r in tried if r["beam"] == beam}  # a shard that has enough is not tried further
        logger.info("a beam of %d finds %d of %d true neighbours", beam, sum(found.values()), len(true))
        if sum(found.values()) >= RECALL * len(true):
            break

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        return next(_met(part, asked, [beam], k + 1, degree))

    slices = starts.count() // ASKED + 1
    everywhere = starts.withColumn("shard", F.explode(F.lit(list(found)).cast("array<long>")))
    asked = everywhere.select("shard", F.pmod(F.xxhash64("query"), F.lit(slices)).alias("slice"), "query", "target", "point")
    shards = graph.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    return shards.groupBy("shard", "slice").cogroup(asked.groupBy("shard", "slice")).applyInArrow(search, "query long, point long, far double")


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row where the SQL condition ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the Euclidean distance; ties go to the
    smaller id.  Equal vectors are one point of the graph, so copies don't crowd out others, and each
    still counts as a neighbour; rows that ask for the same vector share one search.  Vectors that are null, zero or
    not finite throughout take no part.  Rows that share id and vector count once.
    """
    points = stored(distinct_vectors(vectors, k + 1, id_col, vector_col), "points")
    graph = neighbour_graph(points)
    asked = vectors.where(queries).select(column(id_col).alias("query_id"), F.xxhash64(column(vector_col)).alias("same")).distinct()
    starts = asked.select("same").distinct().join(points, "same").select(F.col("same").alias("query"), F.col("vector").alias("target"), "point")
    met = search_graph(graph, points, stored(starts, "queries"), k)
    near = met.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("far", "point"))).where(F.col("place") <= k + 1)
    rows = near.join(points.select("point", "ids"), "point").select(F.col("query").alias("same"), "far", F.explode("ids").alias("id"))
    found = stored(rows.groupBy("same").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "id"))), 1, k + 1).alias("rows")), "nearest")
    others = F.slice(F.filter("rows", lambda r: r["id"] != F.col("query_id")), 1, k)
    ranked = asked.join(found, "same").select("query_id", F.posexplode(others).alias("place", "row"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias(id_col), F.col("row.far").alias("score"))
