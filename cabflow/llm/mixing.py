"""Mix sources to target amounts along a curriculum.

Every source has a weight and a target number of words. Its documents follow
each other in a fixed random order and, where the target exceeds the source,
start over. How fast a source is consumed changes over the training run: its
schedule is a line from a first to a last intensity. The integral of the
schedule is the share of the target consumed by a given moment; its inverse
turns a document's place among the consumed words into its training position,
from 0 (first) to 1 (last). Sorting by position gives the training order.

Running totals within a source are built from bins of documents, so a source
that holds most of the corpus is spread over as many tasks as any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text_columns import SPACE
from cabflow.session import run_dir

WEIGHTS = (5.0, 2.0, 1.0)
# intensity at the start and at the end of training, for each of the weights
SCHEDULES = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    parts = F.size(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"))
    blank_ends = [text.rlike(pattern).cast("int") for pattern in (f"^[{SPACE}]", f"[{SPACE}]\\z")]
    count = parts - blank_ends[0] - blank_ends[1]
    return F.when(text.rlike(f"[^{SPACE}]"), count).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, budget: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Target words of each source (``source``, ``source_size``, any key).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words. None gets more than ``most`` times its own size;
    what is over is shared among the others by weight until it fits. Puts
    ``turn`` and ``target`` in the place of ``source``. There is one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    out = sizes.withColumn("turn", turn).withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("turn")))
    out = out.withColumn("cap", most * F.col("source_size")).withColumn("limit", F.col("cap") / F.col("weight"))
    # sources fill up in the order of cap / weight; the first one that doesn't sets the level for the rest
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(budget) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    out = out.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(whole)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return out.withColumn("target", target).drop("source", "weight", "cap", "limit", "level")


def training_position(share: Column, first: Column, last: Column) -> Column:
    """When a source has delivered ``share`` of its target, if its intensity runs
    in a line from ``first`` to ``last`` (which average 1)."""
    slope = last - first
    root = F.sqrt(first * first + 2 * slope * share)
    return F.least(F.lit(1.0), F.when(F.abs(slope) < 1e-9, share).otherwise((root - first) / slope))


def mix(docs: DataFrame, budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how much of each document a mix takes, and when.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns one row for each
    document with ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (words its source is to give), ``taken`` (words taken, repeats counted: at
    most ``most`` times the size, and less than whole uses only at the one
    document where its source reaches the target) and ``positions`` (when each
    use is due, from 0 to 1). Null sources form one source. A null or empty text
    has size 0 and is never taken. The order within a source depends on ids
    alone, so reruns agree; repeated rows are separate documents. Other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    path = f"{run_dir(spark, 'mixing')}/sizes"
    docs.select("doc_id", "source", name.alias("name"), word_count(F.col("text")).alias("size"), order.alias("order"), F.shiftrightunsigned(order, 52).alias("bin")).write.parquet(path)
    sized = spark.read.parquet(path)

    # 4096 bins of a source; a running total over bins, then one inside each bin
    bins = sized.groupBy("name", "bin").agg(F.sum("size").alias("words"), F.first("source").alias("source"))
    sources = bins.groupBy("name").agg(F.sum("words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sources, budget, most)
    earlier = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("name", "bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")).join(targets, "name")
    inside = Window.partitionBy("name", "bin").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("begin", F.sum("size").over(inside) - F.col("size")).join(starts, ["name", "bin"])
    placed = placed.withColumn("begin", F.col("begin") + F.col("start"))

    first, last = (F.get(F.array(*(F.lit(s[k]) for s in SCHEDULES)), F.col("turn")) for k in (0, 1))
    uses = []
    for turn in range(math.ceil(most)):
        at = F.col("begin") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor(F.col("target")) - at)).cast("long")
        due = training_position((at + words / 2) / F.col("target"), first, last)
        uses.append(F.when(words > 0, F.struct(words.alias("words"), due.alias("due"))))
    placed = placed.withColumn("uses", F.array_compact(F.array(*uses)))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("uses", lambda use: use["due"]).alias("positions"))


def mixed_documents(docs: DataFrame, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of a mix in training order, with the columns of ``docs``.

    A document comes once for each use, always whole; one that the mix doesn't
    take is left out. Rows that repeat a ``doc_id`` follow the first of them.
    """
    plan = mix(docs, budget, most).where("taken > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max("positions").alias("__due"))
    used = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__id"))).withColumn("__due", F.explode("__due"))
    return used.orderBy("__due", "doc_id").select(*docs.columns)


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of all ``documents``, in the order of their first use."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
