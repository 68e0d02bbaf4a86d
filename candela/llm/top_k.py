"""Exact top-k search by inner product with two cover trees.

Near vectors are packed into blocks and each block gets a cover tree: nested balls whose radii halve from level to
level. A pair of nodes, one of each tree, can be skipped when even the largest inner product that their covering radii
allow cannot enter the top k of any query below the query node. Pairs are taken best bound first, and leaves are scored
together. Each query first meets the block that promises most; the k-th score found there holds from the start against
all other blocks, most of which are then skipped as a whole. The k best of each pair of blocks are merged by Spark.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.shared import cut_lineage

#: Vectors in a block, and in a leaf.
QUERY_BLOCK, DATA_BLOCK, LEAF = 512, 2048, 256
#: The most centres around which data vectors are gathered. They are sampled rows; every row goes to one of them.
CENTRES = 256


class Node:
    """A ball around ``centre`` that covers the rows it holds."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.points, self.rows = points, rows
        self.centre = points[rows].mean(axis=0)
        self.radius = float(np.linalg.norm(points[rows] - self.centre, axis=1).max())
        self.reach = float(np.linalg.norm(self.centre))

    @cached_property
    def children(self) -> list[Node]:
        """Smaller balls, made when the search comes here: most nodes are skipped before that."""
        if len(self.rows) <= LEAF or self.radius == 0:
            return []
        # Centres are added, farthest row first, until half the radius covers all rows, or their number says that
        # the rows are too spread out for that; each row goes to its nearest centre.
        own = self.points[self.rows]
        nearest, owner = np.full(len(own), np.inf), np.zeros(len(own), np.int64)
        farthest = int(np.linalg.norm(own - self.centre, axis=1).argmax())
        for k in range(8):
            gap = np.linalg.norm(own - own[farthest], axis=1)
            owner[gap < nearest] = k
            nearest = np.minimum(nearest, gap)
            farthest = int(nearest.argmax())
            if nearest.max() <= self.radius / 2 and k:
                break
        return [Node(self.points, self.rows[owner == k]) for k in np.unique(owner)]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each query the ids and scores of its k best rows but itself, and how many pairs of rows were scored.

    Missing ones score -inf, and so may those below the score ``known`` to be reached by k rows. Ties go to the smaller id.
    """
    best = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        return float(q.centre @ d.centre) + q.radius * d.reach + d.radius * q.reach + q.radius * d.radius

    roots = Node(queries, np.arange(len(queries))), Node(data, np.arange(len(data)))
    waiting, made, scored = [(-bound(*roots), 0, *roots)], 0, 0
    while waiting:
        most, _, q, d = heapq.heappop(waiting)
        # The bound is rounded, so a pair must be clearly worse than the group's worst k-th score to be skipped.
        if -most + 1e-9 * (abs(most) + 1) < np.maximum(best[q.rows, -1], known[q.rows]).min():
            continue
        if not q.children and not d.children:
            scores = np.where(query_ids[q.rows][:, None] == data_ids[d.rows], -np.inf, queries[q.rows] @ data[d.rows].T)
            every = np.hstack([best[q.rows], scores])
            named = np.hstack([ids[q.rows], np.broadcast_to(data_ids[d.rows], scores.shape)])
            order = np.lexsort((named, -every), axis=1)[:, :k]
            scored += scores.size
            best[q.rows], ids[q.rows] = np.take_along_axis(every, order, 1), np.take_along_axis(named, order, 1)
            continue
        split_query = q.children and (not d.children or q.radius > d.radius)
        for a, b in [(c, d) for c in q.children] if split_query else [(q, c) for c in d.children]:
            made += 1
            heapq.heappush(waiting, (-bound(a, b), made, a, b))
    return ids, best, scored


def sampled_centres(data: DataFrame) -> dict[int, np.ndarray]:
    """Data vectors that lie apart, by their length: one for every full block of rows, ``CENTRES`` at most.

    They are drawn from a sample of eight times their number, each with a chance that grows with the square of its distance
    from those drawn before. They only decide which vectors become neighbours, not what is found.
    """
    wanted, rng = min(CENTRES, data.count() // DATA_BLOCK + 1), np.random.default_rng(0)
    found: dict[int, list[list[float]]] = {}
    for row in data.orderBy(F.xxhash64("id"), "id").limit(8 * wanted).select("v").collect():
        found.setdefault(len(row.v), []).append(row.v)
    centres = {}
    for dim, rows in found.items():
        points, drawn = np.array(rows), [0]
        distance = ((points - points[0]) ** 2).sum(axis=1)
        while len(drawn) < wanted and distance.max() > 0:
            # Scaled first, so that the squares of very large components can be added.
            chance = distance / distance.max()
            drawn.append(int(rng.choice(len(points), p=chance / chance.sum())))
            distance = np.minimum(distance, ((points - points[drawn[-1]]) ** 2).sum(axis=1))
        centres[dim] = points[drawn]
    return centres


def with_home(vectors: DataFrame, centres: dict[int, np.ndarray], by_product: bool) -> DataFrame:
    """Adds ``home``: the number of the nearest centre, or of that with the largest inner product (-1: none of this length)."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, home = pc.list_value_length(batch.column("v")).to_numpy(), np.full(batch.num_rows, -1, np.int32)
            for dim, points in centres.items():
                at = np.flatnonzero(lengths == dim)
                products = batch.column("v").take(pa.array(at)).flatten().to_numpy().reshape(-1, dim) @ points.T
                home[at] = (products if by_product else 2 * products - (points**2).sum(axis=1)).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], [*batch.schema.names, "home"])

    return vectors.mapInArrow(assign, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", home int")


def blocks(vectors: DataFrame, size: int, apart: bool) -> DataFrame:
    """Vectors (row, id, v, home, known) packed into rows of up to ``size`` neighbours of one length.

    These have dim, home, block, and rows, ids, known and vectors as lists or bytes. If ``apart``, a block holds vectors of
    one home only. A home with very many vectors, such as copies, is divided over tasks.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, int, float, np.ndarray]]] = {}
        now = None

        def block(dim: int, home: int) -> pa.RecordBatch:
            rows, ids, known, values = zip(*held.pop(dim))
            columns = [pa.array([dim], pa.int32()), pa.array([home], pa.int32()), pa.array([rows], pa.list_(pa.int64())), pa.array([ids], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([known], pa.list_(pa.float64())), pa.array([np.concatenate(values).tobytes()], pa.binary())], ["dim", "home", "rows", "ids", "known", "vectors"])

        for batch in batches:
            for row, i, known, home, v in zip(*(batch.column(n).to_pylist() for n in ("row", "id", "known", "home")), batch.column("v")):
                if apart and home != now:
                    yield from [block(dim, now) for dim in list(held)]
                now, values = home, v.values.to_numpy()
                held.setdefault(len(values), []).append((row, i, known, values))
                if len(held[len(values)]) == size:
                    yield block(len(values), home)
        yield from [block(dim, now) for dim in list(held)]

    ordered = vectors.repartitionByRange("home", F.xxhash64("row")).sortWithinPartitions("home")
    packed = ordered.mapInArrow(pack, "dim int, home int, rows array<bigint>, ids array<bigint>, known array<double>, vectors binary")
    return cut_lineage(packed.withColumn("block", F.monotonically_increasing_id()))


def compared(left: DataFrame, right: DataFrame, on: list[str], k: int) -> DataFrame:
    """The k best rows of each pair of blocks for each query: row (of the query), query_id, id, score."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                dim = batch.column("dim")[at].as_py()
                rows, query_ids, known, ids = (batch.column(n)[at].values.to_numpy() for n in ("query_rows", "query_ids", "query_known", "ids"))
                queries, data = (np.frombuffer(batch.column(n)[at].as_buffer()).reshape(-1, dim) for n in ("queries", "vectors"))
                found, scores, _ = search(queries, query_ids, data, ids, k, known)
                hit = np.isfinite(scores) & (scores >= known[:, None])
                n = hit.sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows, n)), pa.array(np.repeat(query_ids, n)), pa.array(found[hit]), pa.array(scores[hit])], ["row", "query_id", "id", "score"])

    asked = {"rows": "query_rows", "ids": "query_ids", "known": "query_known", "vectors": "queries"}
    pairs = left.select(*on, *(F.col(c).alias(name) for c, name in asked.items())).join(right.select(*on, "ids", "vectors"), on)
    return pairs.mapInArrow(compare, "row long, query_id long, id long, score double")


def prepared(queries: DataFrame, data: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of queries, with a score that k rows are known to reach for each, and blocks of data."""
    queries, data = (df.where("id is not null and size(v) > 0").select(F.monotonically_increasing_id().alias("row"), "id", "v", F.lit(float("-inf")).alias("known")) for df in (queries, data))
    centres = sampled_centres(data)
    right = blocks(with_home(data, centres, by_product=False), DATA_BLOCK, apart=True)
    asked = cut_lineage(with_home(queries, centres, by_product=True))
    first = right.join(right.groupBy("dim", "home").agg(F.min("block").alias("block")), ["dim", "home", "block"])
    reached = compared(blocks(asked, QUERY_BLOCK, apart=True), first, ["dim", "home"], k).groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    # Sums of fractions depend on their order, so the known score is lowered by more than they can differ.
    known = F.coalesce(F.when(F.col("n") == k, F.col("least") - 1e-9 * (F.abs("least") + 1)), F.col("known"))
    return blocks(asked.join(reached, "row", "left").select("row", "id", "v", "home", known.alias("known")), QUERY_BLOCK, apart=False), right


def top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The k rows of ``data`` with the largest inner product for each query: query_id, rank, id, score (double).

    Both have id (long) and v (array<double>). A query's own id is left out; ties go to the smaller id; a query with
    fewer rows to compare gets them all. Only vectors of one length are compared; empty ones and null ids are ignored.
    Scores are exact while the products and their sums are, as with integers up to 2^53 in total. A repeated id is one
    more row, and as a query it is ranked for itself.
    """
    left, right = prepared(queries, data, k)
    # Every query block meets every data block of its length. Data blocks are dealt over shares, and each share gets a
    # copy of the query blocks, so that no task sees all pairs.
    shares = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    right = right.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    found = compared(left, right, ["dim", "share"], k).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
