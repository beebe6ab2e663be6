"""Turns a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept, as a table read
back from storage, so a run that loses executors repeats no more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import labels, line_quality, mixing, packing, quality_rules, similar_texts
from cabflow.session import run_dir


def _without_names(docs: DataFrame, *read: str) -> DataFrame:
    """``docs`` with only the columns ``read`` by name left with theirs, so that
    none clashes with what an operator adds."""
    return docs.toDF(*[c if c in read else f"column {k}" for k, c in enumerate(docs.columns)])


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    A null or empty text has no words and is rejected; ids may be null or repeat.
    An empty table stays empty. The columns stay as they are.
    """
    plain = _without_names(docs, "text")
    judged = quality_rules.apply_rules(plain).select(*plain.columns, F.explode(F.array("kept")).alias("kept"))
    # a filter on the exploded verdict stays behind it; on the column itself, it would work out the rules once for each of their parts
    return judged.where("kept").drop("kept").toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.3) -> DataFrame:
    """Drop documents whose lines look bad to a model of the labelled ones.

    A null or empty text is judged as one empty line; ids may be null or repeat. An
    empty table stays empty. The columns stay as they are.
    """
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = line_quality.train(labels.labelled_sample(*labelled, "quality", F.lit(True), 4000))
    return line_quality.score(_without_names(docs, "text"), model).where(F.col("score") >= least).drop("score").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of similar ones.

    Ids may be null or repeat, so a document is known by a hash of its id and text,
    and its copies by the same one. The groups are worked out on hashes and ids;
    the texts themselves are shuffled once, to pick those that stay.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar_texts.similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    places = rows.select("__row", "doc_id", F.monotonically_increasing_id().alias("place")).groupBy("__row", "doc_id").agg(F.min("place").alias("place"))
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct().join(places, "__row")
    first = members.groupBy("component_id").agg(F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "place")).alias("__row"))
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target amounts, in training order.

    Documents are told apart by id and text, so those without an id or with a
    repeated one are taken as often as their source needs. A null source is one of
    its own, a text without words isn't taken, and an empty table stays empty.
    """
    plain = _without_names(docs, "source", "text")
    told_apart = plain.withColumn("doc_id", F.xxhash64(*(F.col(f"`{plain.columns[docs.columns.index(c)]}`") for c in ("doc_id", "text"))))
    return mixing.mixed_documents(told_apart).drop("doc_id").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, in the order they were written in, into sequences of
    4096 tokens. Files are read by size, so the order comes from the number in
    a file's name and the rows' places in the file."""
    file = docs.metadataColumn("_metadata")
    number = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
    docs = docs.orderBy(number, file["file_name"], file["row_index"])
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", keep_good_documents),
    ("similar documents", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
