"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots, in order of distance. Vectors that
lie close together see the pivots in a similar order. Each block of vectors has an
inverted file: for each pivot the vectors that have it, with its place in their
order. A query walks the lists of its own pivots, which gives the footrule
distance between its order and that of every vector in them; the best by footrule
are ranked again by their true distance.

Pivots are the only thing learned. They are a bounded sample; every vector is
indexed and can be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.objects import Store

PIVOTS = 256
ORDERED = 64  # pivots in a vector's order
RERANKED = 512  # vectors of a block whose true distance a query computes
BLOCK_ROWS = 8192


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite, and isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_pivots(vectors: DataFrame, number: int = PIVOTS) -> dict[int, np.ndarray]:
    """``number`` vectors of each length, chosen by a hash of their values."""
    size = F.size("vector").alias("size")
    distinct = vectors.select(size, "vector", F.xxhash64("vector").alias("hash"))
    chosen = Window.partitionBy("size").orderBy("hash")
    rows = distinct.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= number).orderBy("size", "n").collect()
    return {n: np.array([r["vector"] for r in rows if r["size"] == n]) for n in {r["size"] for r in rows}}


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T  # up to a constant of each vector
    return np.argsort(distance, axis=1, kind="stable")[:, :ORDERED].astype("<i4")


def inverted_file(order: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each pivot's list starts, the rows in the lists, and the pivot's place in their order."""
    by_pivot = np.argsort(order, axis=None, kind="stable")
    starts = np.searchsorted(order.ravel()[by_pivot], np.arange(pivots + 1))
    return starts, by_pivot // order.shape[1], by_pivot % order.shape[1]


def likely_rows(order: np.ndarray, lists: tuple, rows: int, wanted: int) -> np.ndarray:
    """The ``wanted`` rows with the least footrule distance to one query's pivot
    order; of equal ones, the first. Rows without a shared pivot come last."""
    if rows <= wanted:
        return np.arange(rows)
    starts, row, place = lists
    parts = [slice(starts[p], starts[p + 1]) for p in order]
    own = np.repeat(np.arange(len(order)), [s.stop - s.start for s in parts])
    found, place = (np.concatenate([c[s] for s in parts]) for c in (row, place))
    # without a shared pivot the distance is greatest; each shared one takes this off
    nearer = np.bincount(found, weights=2.0 * (len(order) - np.maximum(own, place)), minlength=rows)
    return np.argpartition(np.arange(rows) - nearer * rows, wanted)[:wanted]


BLOCKS = pa.schema([("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("orders", pa.binary())])
BLOCKS_SCHEMA = "size int, ids array<long>, vectors binary, orders binary"


def _blocks(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], limit: int) -> Iterator[pa.RecordBatch]:
    """Gather vectors of one length into blocks, ordered by id (null last)."""
    held: dict[int, tuple[list, list]] = {}

    def block(size: int) -> pa.RecordBatch:
        ids, vectors = held.pop(size)
        by_id = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k]))
        values = np.array(vectors, np.float64)[by_id]
        columns = [[size], [[ids[k] for k in by_id]], [values.tobytes()], [pivot_order(values, pivots[size]).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, BLOCKS)], schema=BLOCKS)

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids, vectors = held.setdefault(len(vector), ([], []))
            ids.append(vec_id)
            vectors.append(vector.values.to_numpy())
            if len(ids) == limit:
                yield block(len(vector))
    for size in list(held):
        yield block(size)


FOUND = "query long, query_id long, vec_id long, score double"


def _search(batches: Iterator[pa.RecordBatch], queries: str, pivots: dict[int, int], k: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each block for all stored queries."""
    store = Store(queries)
    files = sorted(f.path for f in store.files.get_file_info(fs.FileSelector(store.base)) if f.path.endswith(".parquet"))
    for batch in batches:
        for size, ids, vectors, orders in zip(*(c.to_pylist() for c in batch.columns)):
            values = np.frombuffer(vectors).reshape(-1, size)
            lists = inverted_file(np.frombuffer(orders, "<i4").reshape(len(values), -1), pivots[size])
            for number, path in enumerate(files):
                with store.files.open_input_file(path) as file:
                    asked = pq.read_table(file).to_pylist()
                for part, block in enumerate(asked):
                    if block["size"] == size:
                        yield _answers(block, number << 40 | part << 20, ids, values, lists, k)


def _answers(asked: dict, number: int, ids: list, values: np.ndarray, lists: tuple, k: int) -> pa.RecordBatch:
    wanted = np.frombuffer(asked["vectors"]).reshape(len(asked["ids"]), -1)
    orders = np.frombuffer(asked["orders"], "<i4").reshape(len(wanted), -1)
    out: list[tuple] = []
    for at, (query_id, query, order) in enumerate(zip(asked["ids"], wanted, orders)):
        rows = np.sort(likely_rows(order, lists, len(values), max(RERANKED, k)))
        distance = np.sqrt(((values[rows] - query) ** 2).sum(axis=1))
        near = np.argsort(distance, kind="stable")[:k]
        out += [(number + at, query_id, ids[r], d) for r, d in zip(rows[near].tolist(), distance[near].tolist())]
    columns = zip(*out)
    types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, some of these rows.

    Both have ``vec_id`` and ``vector``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go
    to the smaller id (null last). A query's own row isn't among its neighbours,
    but copies of it are. With fewer than ``k`` others it gets them all.

    Vectors that are null, empty or zero, or hold a null, infinite or undefined
    component, take no part; a vector is compared with those of its own length.
    Rows that repeat an id are rows like any other. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    kept, asked = (t.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(usable("vector")) for t in (vectors, queries))
    pivots = sample_pivots(kept)
    folder = run_dir(spark, "queries")
    asked.mapInArrow(lambda b: _blocks(b, pivots, 1024), BLOCKS_SCHEMA).write.parquet(folder)
    numbers = {size: len(p) for size, p in pivots.items()}
    # blocks are spread evenly, as small tables come in few parts
    index = kept.mapInArrow(lambda b: _blocks(b, pivots, BLOCK_ROWS), BLOCKS_SCHEMA)
    spread = index.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("ids"))
    found = spread.mapInArrow(lambda b: _search(b, folder, numbers, k + 1), FOUND)
    # one row more was kept, as one of those with the query's id at distance 0 is its own
    order = [F.col("score"), F.col("vec_id").asc_nulls_last()]
    best = Window.partitionBy("query").orderBy(*order)
    near = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    itself = (F.col("score") == 0) & F.col("vec_id").eqNullSafe(F.col("query_id"))
    own = F.min(F.when(itself, F.col("rank"))).over(Window.partitionBy("query"))
    others = near.withColumn("own", own).where(~F.col("rank").eqNullSafe(F.col("own")))
    return others.select("query_id", F.when(F.col("rank") > F.col("own"), F.col("rank") - 1).otherwise(F.col("rank")).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest found among all ``embeddings`` for every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
