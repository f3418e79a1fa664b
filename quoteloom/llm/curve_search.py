"""Approximate nearest neighbours by largest inner product, over shifted Hilbert curves.

Vectors are projected on several sets of directions.  Each set orders all
vectors along a Hilbert curve through its (shifted) grid, and every curve is cut
into key ranges of bounded size.  A query meets the rows in the ranges around
its own place on each curve; what it finds there is scored exactly and merged.
How many ranges on either side it looks at is measured: a few queries are
answered by brute force, and the window grows until enough of their true
neighbours lie in it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches

DIRECTIONS, BITS = 6, 5  # of each curve: dimensions, and bits for each
FIT_ROWS = 4_000
FIT_QUERIES = 100


def hilbert_rank(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid coordinates (transpose form, then interleaved)."""
    x = [c.astype(np.int64) for c in cells.T]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    rank = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            rank = rank << 1 | ((c ^ turn) >> level & 1)
    return rank


@dataclass
class Curves:
    """Directions and grid edges of each curve, the keys that end its ranges, and the window of ranges to search."""

    directions: np.ndarray  # curves x dimensions x DIRECTIONS
    edges: np.ndarray  # curves x DIRECTIONS x cells
    norm: float
    cuts: list[np.ndarray]
    window: int = 0

    def keys(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Curve keys (rows x curves).  Rows get one more coordinate that makes all norms equal, queries are scaled."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        last = np.zeros_like(length) if queries else np.sqrt(np.maximum(self.norm**2 - length**2, 0))
        spread = np.hstack([vectors * (self.norm / length) if queries else vectors, last])
        cells = [np.stack([np.searchsorted(e, c) for e, c in zip(edges, (spread @ d).T, strict=True)], axis=1) for d, edges in zip(self.directions, self.edges, strict=True)]
        return np.stack([hilbert_rank(c, BITS) for c in cells], axis=1)

    def ranges(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        keys = self.keys(vectors, queries)
        return np.stack([np.searchsorted(c, k) for c, k in zip(self.cuts, keys.T, strict=True)], axis=1)


def fit_grid(sample: np.ndarray, norm: float, curves: int) -> Curves:
    """Orthogonal directions dealt to the curves, and grid edges at shifted quantiles of the sample."""
    rng = np.random.default_rng(7)
    dims, blocks = sample.shape[1] + 1, []
    while sum(b.shape[1] for b in blocks) < curves * DIRECTIONS:
        blocks.append(np.linalg.qr(rng.normal(size=(dims, dims)))[0])
    directions = np.stack(np.split(np.hstack(blocks)[:, : curves * DIRECTIONS], curves, axis=1))
    spread = np.hstack([sample, np.sqrt(np.maximum(norm**2 - (sample**2).sum(1, keepdims=True), 0))])
    cells = 1 << BITS
    at = (np.arange(1, cells) - rng.random((curves, 1))) / cells
    edges = np.stack([np.quantile(spread @ d, q, axis=0).T for d, q in zip(directions, at, strict=True)])
    return Curves(directions, edges, norm, [np.zeros(0, np.int64)] * curves)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best rows but itself: query, place of the row, and score in double precision."""
    spare = min(len(rows), 3 * k + 1)
    near = queries.astype(np.float32) @ rows.astype(np.float32).T
    top = np.argpartition(-near, spare - 1, axis=1)[:, :spare]
    q = np.repeat(np.arange(len(queries)), spare)
    at = top.ravel()
    score = (queries[q] * rows[at]).sum(axis=1)
    other = ids[at] != query_ids[q]
    q, at, score = q[other], at[other], score[other]
    order = np.lexsort((ids[at], -score, q))
    q, at, score = q[order], at[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return q[keep], at[keep], score[keep]


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: not null or zero, only finite components, and of the commonest length."""
    v = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    sizes = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return v.where(F.size("embedding") == (sizes[0].n if sizes else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 8, range_rows: int = 8192, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each row of ``queries``, but the query itself.

    Both have ``vec_id`` and ``embedding``.  Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller ``vec_id``.  Vectors that ``usable`` leaves
    out take no part; an empty table gives no rows.  Of equal vectors only the
    ``k`` + 1 with the smallest ids are searched, as no more can be among the nearest.
    """
    rows = usable(vectors)
    equal = W.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n")
    size, norm = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()
    asked = usable(queries)
    if not size:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).where("false")
    by_hash = (F.xxhash64("vec_id"), "vec_id")
    grid = fit_grid(np.array([r.embedding for r in rows.orderBy(*by_hash).limit(FIT_ROWS).collect()]), norm, curves)
    grid = _cut(rows, grid, max(1, round(size / range_rows)))
    tests = asked.orderBy(*by_hash).limit(FIT_QUERIES).collect()
    grid = _widen(rows, grid, tests, k, recall)

    def place(window: int, queries: bool):
        def run(ids: pa.Array, vector: pa.Array) -> dict:
            at = grid.ranges(_matrix(vector), queries)
            curve, low, high = np.arange(at.shape[1]), np.maximum(at - window, 0), at + window
            spots = [[int(c) << 32 | r for c in curve for r in range(low[i, c], min(high[i, c], len(grid.cuts[c])) + 1)] for i in range(len(at))]
            return {"vec_id": ids, "embedding": vector, "spots": spots}

        return run

    schema = "vec_id long, embedding array<double>, spots array<long>"
    spread = lambda df, window, queries: map_batches(df, place(window, queries), schema).select("vec_id", "embedding", F.explode("spots").alias("spot"))

    # One sorted list for each query and range, merged by query: at most curves x (2 x window + 1) x k entries.
    near = pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])
    lists = pa.schema([("query_id", pa.int64()), ("near", pa.list_(near))])

    def search(q: pa.Table, r: pa.Table) -> pa.Table:
        if not q.num_rows or not r.num_rows:
            return lists.empty_table()
        ids, query_ids = r["vec_id"].to_numpy(), q["vec_id"].to_numpy()
        data, asked_for = _matrix(r["embedding"].combine_chunks()), _matrix(q["embedding"].combine_chunks())
        parts = []
        for i in range(0, len(query_ids), 512):
            own = query_ids[i : i + 512]
            which, at, score = _best(asked_for[i : i + 512], own, data, ids, k)
            found = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[at])], fields=list(near))
            ends = pa.array(np.searchsorted(which, np.arange(len(own) + 1)), pa.int32())
            parts.append(pa.Table.from_arrays([pa.array(own), pa.ListArray.from_arrays(ends, found)], schema=lists))
        return pa.concat_tables(parts)

    found = spread(asked, grid.window, True).groupBy("spot").cogroup(spread(rows, 0, False).groupBy("spot")).applyInArrow(
        search, "query_id long, near array<struct<away double, vec_id long>>"
    )
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("place", "row")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", (-F.col("row.away")).alias("score")
    )


def _cut(rows: DataFrame, grid: Curves, count: int) -> Curves:
    """Cut every curve into ``count`` ranges with about as many rows each."""
    if count == 1:
        return grid
    keyed = map_batches(rows, lambda ids, v: {"keys": grid.keys(_matrix(v), False).tolist()}, "keys array<long>")
    shares = [i / count for i in range(1, count)]
    cuts = keyed.agg(*(F.percentile_approx(F.col("keys")[c], shares, 100 * count) for c in range(len(grid.cuts)))).first()
    return replace(grid, cuts=[np.unique(c) for c in cuts])


def _widen(rows: DataFrame, grid: Curves, tests: list, k: int, recall: float) -> Curves:
    """Find the smallest window that holds ``recall`` of the test queries' true neighbours on some curve."""
    if not tests or not any(len(c) for c in grid.cuts):
        return grid
    ids, vectors = np.array([t.vec_id for t in tests]), np.array([t.embedding for t in tests])
    own = grid.ranges(vectors, True)

    def true_neighbours(row_ids: pa.Array, v: pa.Array) -> dict:
        data, names = _matrix(v), row_ids.to_numpy()
        q, at, score = _best(vectors, ids, data, names, k)
        away = np.abs(grid.ranges(data, False)[at] - own[q]).min(axis=1)
        return {"q": q, "vec_id": names[at], "score": score, "away": away}

    found = map_batches(rows, true_neighbours, "q long, vec_id long, score double, away long")
    rank = F.row_number().over(W.partitionBy("q").orderBy(F.desc("score"), "vec_id"))
    away = found.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy("away").count().orderBy("away").collect()
    held = np.cumsum([r["count"] for r in away])
    return replace(grid, window=int(away[int(np.searchsorted(held, recall * held[-1]))].away)) if len(away) else grid
