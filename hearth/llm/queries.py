"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored, table
from hearth.llm.decontamination import find_passages
from hearth.llm.lines import drop_shared_lines
from hearth.llm.packing import pack_tokens
from hearth.llm.phrases import collocations
from hearth.llm.quality import fit_quality, score_quality
from hearth.llm.repeats import drop_repeats
from hearth.llm.rollups import TokenRollup, count_tokens
from hearth.llm.sharding import assign_shards
from hearth.llm.simhash import near_duplicates
from hearth.llm.tokens import default_tokenizer
from hearth.llm.toxicity import fit_toxicity, score_toxicity
from hearth.llm.urls import UrlRule, judge_urls
from hearth.llm.winnowing import fingerprint_documents, fingerprint_text
from hearth.session import output_path

URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, radius=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, by stated rules and what document labels say of its tokens."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES, table(spark, folder, "labels"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept as a rollup.

    The rollup grows in batches: a quarter of the documents first enters with an estimate from
    the text's length and is recounted, some are withdrawn for one batch, and one batch is
    delivered twice. The totals are those of the exact counts of all documents.
    """
    tokenizer = default_tokenizer()
    docs = table(spark, folder, "documents")
    # written first, so that every text is tokenized once and not per batch
    counts = stored(docs.select(
        "doc_id", "source", "lang", F.lit(os.path.basename(tokenizer)).alias("tokenizer"),
        count_tokens(F.col("text"), tokenizer, spark).alias("tokens"),
        F.coalesce(F.ceil(F.char_length("text") / 4), F.lit(0)).alias("estimate"),
        # rows without an id can't be revised, so they come with the last quarter
        F.when(F.col("doc_id").isNull(), 3).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(4))).alias("quarter"),
        (F.pmod(F.xxhash64("doc_id", F.lit("withdrawn")), F.lit(10)) == 0).alias("withdrawn"),
    ), "token-counts")
    quarter = F.col("quarter")
    again = (quarter == 0) & F.col("withdrawn")
    deliveries = [
        ("first", quarter <= 1, F.when(quarter == 1, F.col("estimate")).otherwise(F.col("tokens"))),
        ("second", (quarter == 1) | (quarter == 2) | again, F.when(~again, F.col("tokens"))),
        ("second", (quarter == 1) | (quarter == 2) | again, F.when(~again, F.col("tokens"))),
        ("third", (quarter == 3) | again, F.col("tokens")),
    ]
    rollup = TokenRollup(spark, output_path(spark, "token-rollup"))
    for batch, rows, tokens in deliveries:
        rollup.commit(batch, counts.where(rows).withColumn("tokens", tokens))
    return rollup.totals()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    return pack_tokens(table(spark, folder, "documents"), capacity=4096)


def held_out(id_col: str = "doc_id"):
    """Ids kept apart from training: a third of all, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is kept out of the fit."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because others hold them too, with a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of nearly equal bytes."""
    dealt = assign_shards(table(spark, folder, "documents"), 8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and its similarity."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprint of every document and of its edited text, with likenesses."""
    return fingerprint_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("selected")).alias("fingerprint"),
        fingerprint_text(F.col("edited_selected")).alias("edited_fingerprint"), "near_edited", "near_next",
        F.col("selected.position").alias("positions"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document since 400 bytes around them recur, with a digest of the rest."""
    return drop_repeats(table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.octet_length("kept").cast("long").alias("n_kept"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, of phrases found a hundred times or more."""
    return collocations(table(spark, folder, "documents"), least=100, top=2000)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is kept out of the fit.

    `predicted` cuts at a score of 0.3, `flagged` at the threshold of the document's language.
    """
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~kept_out))
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "flagged"
    )
