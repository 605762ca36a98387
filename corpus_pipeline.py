"""Prepares a document table for training, in five stages over whole tables.

Each stage takes (spark, docs, folder), where `folder` holds the tables documents, labels and
benchmark, and returns a DataFrame. `run` writes every stage's result as Parquet into the
shared folder and hands the next stage what it reads back, so a lost executor costs one task.
All stages but the last return the columns of documents, with the values they came with but for
shortened texts; further columns may have any name. Null and blank texts are scored, linked and
packed like any other text, repeated rows like copies; a row without an id keeps all its lines,
and of a near-duplicate group only rows with ids are dropped. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage, stored, table
from hearth.llm.decontamination import find_passages
from hearth.llm.lines import drop_shared_lines
from hearth.llm.packing import pack_tokens
from hearth.llm.quality import fit_quality, score_quality
from hearth.llm.simhash import near_duplicates


def unused(docs: DataFrame, name: str) -> str:
    """`name`, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the labelled texts' compression classifier scores at least one half."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    score = unused(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that five documents or more share, but for one copy; texts and n_chars follow."""
    # all other columns travel in one, so that none is taken for those that the operator adds
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    kept = drop_shared_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of every near-duplicate group.

    A line that many documents shared is left only in the largest id that held it, so the smallest
    id of a group could have lost lines that a near copy still has.
    """
    groups = cut_lineage(near_duplicates(docs, words_per_shingle=3, radius=2))
    kept = groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id")).select("doc_id")
    copies = cut_lineage(groups.where("doc_id is not null").select("doc_id").join(kept, "doc_id", "left_anti"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = cut_lineage(find_passages(docs, table(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every kept document in sequences of 4,096 tokens."""
    return pack_tokens(docs, capacity=4096)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
