"""Approximate nearest neighbours by counting collisions of projections.

Each shard of the vectors keeps its projections on random directions as sorted
arrays.  A query opens a window around its own projection in every array, wide
enough for vectors within some radius of it, and counts how many windows each
vector lies in.  Vectors that reach a threshold are compared exactly.  The radius
doubles, widening the same windows, until enough neighbours lie within it.

The measure is the inner product.  Within a shard vectors are scaled by the
largest length and get one further coordinate that fills them up to length one;
the largest inner product is then the smallest distance.  Shards hold vectors of
similar length, so that a few very long ones do not blur the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import scratch_path, stored

DIRECTIONS = 64
REACH = 1.2
"""Half width of a window as a multiple of the radius; a vector at the radius collides in ``erf(REACH / sqrt(2))`` of them."""

ALLOWED_MISSES = 1.9
"""Standard deviations by which a vector at the radius may stay below its expected collisions."""

SHARD_ROWS = 8_192
QUERY_BLOCK = 20_000
"""Queries that one pass over the vectors answers, which bounds what tasks hold; more queries take further passes."""

SAMPLE_ROWS = 10_000
"""Vectors whose inner products give each query a radius to start from; every vector is searched all the same."""

FOUND = ["query_id", "vec_id", "score"]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, ties by smaller ``vec_id``.  A row is never its own neighbour.  Rows take
    no part when their id or vector is null, or the vector is empty, zero or has a component that is null or not
    finite.  Of several rows with one id the smallest vector counts.  Vectors of different dimensions are
    not compared.  A query with fewer than ``k`` candidates gets all of them.
    """
    usable = _usable(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(usable)
    count = rows.count()
    shards = rows.repartitionByRange(max(1, -(-count // SHARD_ROWS)), length, "vec_id")
    asked = stored(_usable(queries))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    if blocks > 1:
        shards = stored(shards)
    sample = _matrices(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().to_batches())
    path = scratch_path(rows.sparkSession, "neighbours")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toArrow()
        searches = {size: Queries.bounded(ids, found, *sample.get(size, (ids[:0], found[:0])), k)
                    for size, (ids, found) in _matrices(own.to_batches()).items()}
        (shards.mapInArrow(_searcher(searches, k), "query_id bigint, vec_id bigint, score double")
         .write.mode("append").parquet(path))
        for search in searches.values():  # what the sample has shown counts as found
            (rows.sparkSession.createDataFrame(search.seen, "query_id bigint, vec_id bigint, score double")
             .write.mode("append").parquet(path))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = rows.sparkSession.read.schema("query_id bigint, vec_id bigint, score double").parquet(path)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _matrices(batches: Iterable[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of all batches, by dimension."""
    parts: dict[int, list] = {}
    for batch in batches:
        ids, lists = batch.column("vec_id").to_numpy(), batch.column("embedding")
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        owner = np.repeat(sizes, sizes)
        for size in np.unique(sizes).tolist():
            parts.setdefault(size, []).append((ids[sizes == size], values[owner == size].reshape(-1, size)))
    return {size: (np.concatenate([p[0] for p in own]), np.concatenate([p[1] for p in own]))
            for size, own in parts.items()}


@dataclass
class Queries:
    """Queries of one dimension, with the smallest inner product that can still be among the ``k`` largest.

    ``seen`` has the ``k`` best of the sample for each query.
    """

    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    seen: pa.Table

    @staticmethod
    def bounded(ids: np.ndarray, vectors: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> Queries:
        least = np.full(len(ids), -np.inf)
        seen = [pa.record_batch([pa.array(ids[:0]), pa.array(ids[:0]), pa.array(least[:0])], FOUND)]
        for start in range(0, len(ids), 512):
            part = slice(start, start + 512)
            products = vectors[part] @ sample.T
            products[ids[part, None] == sample_ids] = -np.inf
            if products.shape[1] > k:
                best = np.argpartition(products, -k, axis=1)[:, -k:]
                least[part] = np.take_along_axis(products, best, 1).min(1)
                scores = (sample[best] * vectors[part, None]).sum(2)
                seen.append(pa.record_batch([pa.array(np.repeat(ids[part], k)), pa.array(sample_ids[best].ravel()),
                                             pa.array(scores.ravel())], FOUND))
        slack = 1e-9 * np.linalg.norm(vectors, axis=1) * np.linalg.norm(sample, axis=1).max(initial=0)
        return Queries(ids, vectors, least - slack, pa.Table.from_batches(seen))


def _searcher(searches: dict[int, Queries], k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, (ids, vectors) in _matrices(batches).items():
            if size in searches:
                yield from _search(ids, vectors, searches[size], k)

    return search


def _search(ids: np.ndarray, vectors: np.ndarray, queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's best rows of one shard, as far as they can be among its ``k`` best of all."""
    count, size = vectors.shape
    longest = np.linalg.norm(vectors, axis=1).max()
    directions = np.random.default_rng(size).normal(size=(size + 1, DIRECTIONS))
    filled = np.sqrt(np.maximum(0, 1 - (vectors / longest) ** 2 @ np.ones(size)))
    projected = (vectors / longest) @ directions[:size] + filled[:, None] * directions[size]
    order = np.argsort(projected, axis=0).T.copy()
    arrays = np.take_along_axis(projected.T, order, 1)
    ranks = np.empty(order.shape, np.min_scalar_type(count))
    np.put_along_axis(ranks, order, np.arange(count, dtype=ranks.dtype)[None], 1)
    lengths = np.linalg.norm(queries.vectors, axis=1)
    centres = (queries.vectors / lengths[:, None]) @ directions[:size]
    scale = lengths * longest
    farthest = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(queries.least / scale, -1)))
    share = erf(REACH / sqrt(2))
    enough = DIRECTIONS * share - ALLOWED_MISSES * sqrt(DIRECTIONS * share * (1 - share))
    open_ = np.flatnonzero((queries.least <= scale) & np.isfinite(queries.least))
    results: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in np.flatnonzero(~np.isfinite(queries.least)):
        results[i] = _best(np.arange(count), ids, vectors, queries, i, k)
    for start in range(0, len(open_), 256):
        part = open_[start:start + 256]
        hits = np.zeros((len(part), count), np.uint8)
        left = right = _places(arrays, centres[part])
        going = np.arange(len(part))
        for fraction in (0.25, 0.5, 1.0):
            radius = farthest[part[going]] * fraction
            low = _places(arrays, centres[part[going]] - REACH * radius[:, None])
            high = _places(arrays, centres[part[going]] + REACH * radius[:, None])
            further = []
            for j, q in enumerate(going):
                if (high[j] - low[j]).sum() < ranks.size / 16:
                    new = [piece for row, a, b, c, d in zip(order, low[j], left[j], right[j], high[j])
                           for piece in (row[a:b], row[c:d])]
                    hits[q] += np.bincount(np.concatenate(new), minlength=count).astype(np.uint8)
                else:  # wide windows are counted faster by the place of each vector in each array
                    width = (high[j] - low[j]).astype(ranks.dtype)
                    inside = (ranks - low[j].astype(ranks.dtype)[:, None]) < width[:, None]
                    hits[q] = inside.view(np.uint8).sum(0, dtype=np.uint8)
                i = part[q]
                results[i] = _best(np.flatnonzero(hits[q] >= enough), ids, vectors, queries, i, k)
                within = (1 - radius[j] ** 2 / 2) * scale[i]
                if len(results[i][1]) < k or results[i][1][-1] < within:
                    further.append(j)
            left, right, going = low[further], high[further], going[further]
    for i, (found, scores) in results.items():
        if len(found):
            yield pa.record_batch([pa.array(np.full(len(found), queries.ids[i])), pa.array(found), pa.array(scores)], FOUND)


def _places(arrays: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value of a row stands in the sorted array of its column."""
    return np.array([np.searchsorted(a, v) for a, v in zip(arrays, values.T)]).T


def _best(near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, queries: Queries, i: int,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact inner products of the ``k`` best among the rows ``near``."""
    near = near[ids[near] != queries.ids[i]]
    rough = vectors[near] @ queries.vectors[i]
    least = queries.least[i]
    if len(near) > k:
        least = max(least, np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max())
    near = near[rough >= least]
    # Summed row by row, so that equal vectors get equal scores in every shard.
    scores = (vectors[near] * queries.vectors[i]).sum(1)
    first = np.lexsort((ids[near], -scores))[:k]
    return ids[near][first], scores[first]


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"), 20)
