"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash table maps a vector to a bucket: PROJECTIONS random projections, each cut into cells of
equal width, the outer ones open.  A query visits the buckets of each table in the order
of the chance that a neighbour lies there, until these chances add up to SUCCESS and the buckets hold
as many candidates as asked for.  How near a neighbour is gets measured first, for a few queries
against all vectors.  What any table's visits meet is ranked by exact inner products.

Vectors travel in blocks, dealt by a hash of their ids, so a bucket or a repeated vector that
holds many rows is spread over all blocks.  Queries are packed in blocks as well, and each meets
every block of vectors once.  Neighbours in many dimensions are seldom much nearer than the
rest, so the visited buckets may hold half of all vectors; a block product masked by
the buckets is then cheaper than picking pairs one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.stored import stored

TABLES, PROJECTIONS = 3, 6
#: Width of a cell in standard deviations of a projection, and cells per projection.
CELL, CELLS = 1.4, 3
#: Chance per table to meet a neighbour.
SUCCESS = 0.66
#: Queries whose true neighbours are measured.
MEASURED_QUERIES = 100
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 4000, 2000
SEED = 11
_PLACES = np.array(list(itertools.product(range(CELLS), repeat=PROJECTIONS)))
_EDGES = np.array([-np.inf, *(CELL * (np.arange(1, CELLS) - CELLS / 2)), np.inf])


def _directions(dimension: int) -> np.ndarray:
    """Normal (2-stable) random directions, (dimension, tables * projections)."""
    return np.random.default_rng(SEED).normal(size=(dimension, TABLES * PROJECTIONS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _projected(vectors: np.ndarray) -> np.ndarray:
    return (_unit(vectors) @ _directions(vectors.shape[1])).reshape(len(vectors), TABLES, PROJECTIONS)


def _buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket of each vector in each table."""
    cells = np.searchsorted(_EDGES[1:-1], _projected(vectors), "right")
    return (cells * CELLS ** np.arange(PROJECTIONS)[::-1]).sum(axis=2).astype(np.int16)


def _visits(queries: np.ndarray, cosines: list[float], held: np.ndarray, count: int) -> np.ndarray:
    """Whether each query visits each bucket of each table.

    Neighbours are expected at each of the cosines; `held` has the number of vectors in each bucket.
    """
    projected = _projected(queries)
    visits = np.zeros((len(queries), TABLES, len(_PLACES)), bool)
    for near in cosines:
        steps = (_EDGES - near * projected[..., None]) / math.sqrt(2 * (1 - near**2))
        below = np.vectorize(math.erf, otypes=[float])(steps) / 2
        chance = np.log(np.diff(below, axis=3) + 1e-300)
        success = sum(chance[:, :, i, _PLACES[:, i]] for i in range(PROJECTIONS))
        order = np.argsort(-success, axis=2, kind="stable")
        ranked, rows = np.exp(np.take_along_axis(success, order, 2)), np.take_along_axis(held[None], order, 2)
        # one of the rows may be the query itself
        further = (np.cumsum(ranked, axis=2) - ranked < SUCCESS) | (np.cumsum(rows, axis=2) - rows <= count)
        visits |= np.take_along_axis(further, np.argsort(order, axis=2), 2)
    return visits


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _pack(hashed: Callable[[np.ndarray], np.ndarray]):
    def pack(group: pa.Table) -> pa.Table:
        """One row for a block: ids in ascending order, vectors and their hashes as raw arrays."""
        ids = np.asarray(group.column("id"))
        order = np.argsort(ids, kind="stable")
        vectors = _matrix(group.column("vector").combine_chunks())[order]
        values = [ids[order].tobytes(), vectors.tobytes(), hashed(vectors).tobytes()]
        return pa.table({"block": group.column("block").slice(0, 1), **{k: pa.array([v], pa.binary()) for k, v in zip(("ids", "vectors", "hashed"), values)}})

    return pack


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the vectors lie in each bucket; buckets are numbered through all tables."""
    held = np.zeros(TABLES * len(_PLACES), np.int64)
    for batch in batches:
        if len(batch):
            held += np.bincount((_buckets(_matrix(batch.column(0))) + np.arange(TABLES) * len(_PLACES)).ravel(), minlength=len(held))
    filled = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], ["bucket", "held"])


def _nearest(q_ids: np.ndarray, q: np.ndarray, met: np.ndarray, ids: np.ndarray, x: np.ndarray, count: int) -> tuple:
    """Query, id and inner product of the `count` best vectors that each query has met."""
    met = met & (q_ids[:, None] != ids[None, :])
    # products of equal vectors may differ in their last bits by their place in the block
    near = np.where(met, np.round(q @ x.T, 12), -np.inf)
    least = np.partition(near, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(q), -np.inf)
    row, at = np.nonzero((near >= least[:, None]) & met)
    order = np.lexsort((at, -near[row, at], row))
    row, at = row[order], at[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, at = row[place < count], at[place < count]
    return q_ids[row], ids[at], (q[row] * x[at]).sum(axis=1)


def _measure(q_ids: np.ndarray, q: np.ndarray, count: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _nearest(q_ids, q, np.True_, np.asarray(batch.column(0)), _unit(_matrix(batch.column(1))), count)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query_id", "id", "score"])

    return measure


def _rank(count: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in zip(*batch.columns):
                raw = [c.as_buffer() for c in cells]
                q_ids, ids = np.frombuffer(raw[0], np.int64), np.frombuffer(raw[3], np.int64)
                q, x = (np.frombuffer(raw[i], np.float64).reshape(n, -1) for i, n in ((1, len(q_ids)), (4, len(ids))))
                bits = np.unpackbits(np.frombuffer(raw[2], np.uint8), count=len(q_ids) * TABLES * len(_PLACES))
                visits = bits.view(bool).reshape(len(q_ids), TABLES, -1)
                buckets = np.frombuffer(raw[5], np.int16).reshape(len(ids), TABLES)
                met = visits[:, 0, buckets[:, 0]]
                for table in range(1, TABLES):
                    met |= visits[:, table, buckets[:, table]]
                found = _nearest(q_ids, q, met, ids, x, count)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query_id", "id", "score"])

    return rank


def _best(found: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _cosines(rows: DataFrame, count: int) -> list[float]:
    """Least, middle and greatest cosine of the true neighbours of some queries, those with the smallest hashes."""
    sample = rows.where("asks").orderBy(F.xxhash64("id"), "id").limit(MEASURED_QUERIES).select("id", "vector").collect()
    if not sample:
        return [0.0]
    measure = _measure(np.array([r["id"] for r in sample]), _unit(np.array([r["vector"] for r in sample])), count)
    found = _best(rows.select("id", "vector").mapInArrow(measure, "query_id long, id long, score double"), count)
    measured = found.agg(F.percentile("score", F.array(F.lit(0.0), F.lit(0.5), F.lit(1.0)))).first()[0]
    # below 0 the far side would come first, and at 1 there is no spread
    return sorted({min(max(c, 0.0), 0.99) for c in measured or [0.0]})


def nearest_neighbours(vectors: DataFrame, asks: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the `count` vectors of largest inner product found for each query.

    Every query gets `count` rows, or all candidates if there are fewer.
    Queries are the rows for which `asks` holds; every other row is a candidate, and the queries
    are candidates of each other.  Ranks go by score, equal ones by the smaller id.  Vectors that
    are null, zero or hold null or non-finite components take no part, nor do those whose
    dimension is not the most frequent one.  The buckets are chosen by direction, so recall holds
    for vectors of similar length.  Ids must be unique whole numbers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    sizes = rows.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    frequent = sizes.orderBy(F.desc("rows"), "dimension").first()
    dimension, total, asked = frequent or (0, 0, 0)
    rows = rows.where(F.size("vector") == dimension)

    def blocks(part: DataFrame, count: int, hashed: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        dealt = part.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(max(1, count))).cast("int").alias("block"))
        return dealt.groupBy("block").applyInArrow(_pack(hashed), "block int, ids binary, vectors binary, hashed binary")

    filled = np.zeros((TABLES, len(_PLACES)), np.int64)
    for bucket, n in rows.select("vector").mapInArrow(_count_buckets, "bucket long, held long").groupBy("bucket").sum("held").collect():
        filled.flat[bucket] = n
    cosines = _cosines(rows, count)
    n_blocks = -(-total // VECTORS_PER_BLOCK)
    held = blocks(rows, n_blocks, _buckets)
    queries = blocks(rows.where("asks"), -(-asked // QUERIES_PER_BLOCK), lambda q: np.packbits(_visits(q, cosines, filled, count)))
    queries = stored(queries.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), F.col("hashed").alias("visits")), "query-blocks")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1))))
    pairs = queries.join(held, "block").select("q_ids", "q", "visits", "ids", "vectors", "hashed")
    found = pairs.mapInArrow(_rank(count), "query_id long, id long, score double")
    return _best(found, count).select("query_id", "rank", F.col("id").alias(id_col), "score")
