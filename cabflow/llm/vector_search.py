"""Exact top-k inner products between integer vectors, by MaxScore.

Each component of a query is a term, its postings are that component of every
candidate, and its bound is the most it can add to a score. Terms are sorted by
bound. The essential terms of a query are those that candidates need to reach
the query's threshold, its k-th best score so far; only they are traversed for
every candidate. The remaining terms are probed for the candidates that can
still compete. Candidates are cut into shards and queries into blocks; every
pair of both is one piece of work, and the shards' best are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
STEP_ROWS = 1024


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a shard for each query, ties to the smaller id.

    Returns the positions of the queries, ids and scores. Values are whole
    numbers whose products and sums single precision holds exactly below 2^24;
    larger ones are computed in double precision.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64
    queries, rows = queries.astype(kind), rows.astype(kind)
    top = np.maximum(queries * rows.max(axis=0), queries * rows.min(axis=0))  # the most each term can add
    rank = np.argsort(top, axis=1)
    rising = np.take_along_axis(top, rank, axis=1)
    room = np.cumsum(np.maximum(rising, 0), axis=1)
    threshold = np.full(len(queries), -np.inf)
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    for begin in range(0, len(rows), STEP_ROWS):
        part, ids = rows[begin : begin + STEP_ROWS], row_ids[begin : begin + STEP_ROWS]
        # terms are left out of the traversal while all they can add stays under a quarter of the threshold
        optional = np.zeros(queries.shape, bool)
        np.put_along_axis(optional, rank, room < np.maximum(threshold, 0)[:, None] / 4, axis=1)
        essential = np.where(optional, 0, queries)
        scores = essential @ part.T
        rest = np.where(optional, np.maximum(top, 0), 0).sum(axis=1)
        q, r = np.nonzero(scores + rest[:, None] > threshold[:, None])
        keep = query_ids[q] != ids[r]
        q, r = q[keep], r[keep]
        found = scores[q, r]
        for at in range(0, len(q), 1 << 16):
            some = slice(at, at + (1 << 16))
            found[some] += np.einsum("ij,ij->i", (queries - essential)[q[some]], part[r[some]])
        # merge with the best so far, which have smaller ids and so win ties
        count = np.bincount(q, minlength=len(queries))
        place = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        width = k + int(count.max(initial=0))
        all_scores, all_ids = np.full((len(queries), width), -np.inf), np.zeros((len(queries), width), np.int64)
        all_scores[:, :k], all_ids[:, :k] = best_scores, best_ids
        all_scores[q, k + place], all_ids[q, k + place] = found, ids[r]
        pick = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
        best_scores, best_ids = np.take_along_axis(all_scores, pick, axis=1), np.take_along_axis(all_ids, pick, axis=1)
        threshold = best_scores[:, -1]
    q, place = np.nonzero(np.isfinite(best_scores))
    return q, best_ids[q, place], best_scores[q, place].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather vectors into blocks: ids and values as bytes. Vectors of different
    lengths go to different blocks."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(width: int) -> pa.RecordBatch:
        ids, values = (np.concatenate(x) for x in zip(*held.pop(width)))
        return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([values.astype("<i4").tobytes()], pa.binary())], names=["width", "ids", "vectors"])

    for batch in batches:
        ids, column = batch.column(0).to_numpy(), batch.column(1)
        sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
        for width in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == width)
            at = (column.offsets.to_numpy()[:-1] - column.offsets[0].as_py())[rows]
            vectors = values[at[:, None] + np.arange(width)]
            for k in range(0, len(rows), SHARD_ROWS):
                held.setdefault(width, []).append((ids[rows[k : k + SHARD_ROWS]], vectors[k : k + SHARD_ROWS]))
                if sum(len(i) for i, _ in held[width]) >= SHARD_ROWS:
                    yield block(width)
    for width in list(held):
        yield block(width)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, ids, vectors, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
            own = np.frombuffer(query_ids, np.int64)
            q, found, scores = best_of_shard(np.frombuffer(queries, "<i4").reshape(-1, width), own, np.frombuffer(vectors, "<i4").reshape(-1, width), np.frombuffer(ids, np.int64), k)
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``vec_id`` and ``vector`` (array<long>, values below 2^31).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer than ``k`` candidates gets them all.
    A candidate with the query's own id is skipped. Rows with a null id, a null
    or empty vector or a null component take no part; vectors are compared with
    those of their own length. Rows that repeat an id count once. Other columns
    are ignored.
    """
    def blocks(table: DataFrame) -> DataFrame:
        usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
        once = table.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        return once.mapInArrow(_blocks, "width int, ids binary, vectors binary")

    asked = blocks(queries).select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = blocks(vectors).join(asked, "width").repartition(F.xxhash64("ids", "query_ids"))
    found = pairs.select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(embedding: str, steps: int) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down; null if the
    vector or one of its components is null, infinite or not a number."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_steps("embedding", 64).alias("vector"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0))
