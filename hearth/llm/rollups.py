"""Token totals that follow inserts, deletes and recounts of documents batch by batch."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tokens import default_tokenizer, encoder
from hearth.session import ship_package

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(text: Column, tokenizer: str, spark: SparkSession) -> Column:
    """Number of token ids of each whole text; 0 for null."""
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(definition.value).encode
        return texts.map(lambda t: len(encode(t)) // 4).astype("int64")

    return count(F.coalesce(text, F.lit("")).cast("binary"))


class TokenRollup:
    """Additive token totals by source, language and tokenizer version, kept as signed entries.

    A batch is a folder `batch=<id>` of entries (doc_id, source, lang, tokenizer, sign, tokens)
    and of changes, their sums for each group. A new or revised count takes back the document's
    standing entry and adds the new one; a delete only takes back. The sign is also the number of
    documents an entry stands for. Totals add up the changes, a few rows for each batch, and never
    read entries. A batch counts once its changes carry Spark's _SUCCESS mark; committing it again
    changes nothing, and a half-written batch is ignored and written anew under another attempt.
    """

    SCHEMA = "doc_id long, source string, lang string, tokenizer string, sign int, tokens long"
    CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[str, str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/changes/_SUCCESS")) or []
        folders = sorted(str(m.getPath().getParent().getParent()) for m in marks)
        return {f.split("/")[-2].removeprefix("batch="): f for f in reversed(folders)}

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{folder}/{part}" for folder in sorted(self._committed().values())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def entries(self) -> DataFrame:
        return self._read("entries", self.SCHEMA)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply changes (doc_id, source, lang, tokenizer, tokens) once; null tokens delete.

        Of several changes to one document and tokenizer the largest count holds. Rows without
        an id are documents of their own, which later batches can't revise or delete. Returns
        whether the batch was new.
        """
        if batch_id in self._committed():
            return False
        key = ["doc_id", "tokenizer"]
        # alike rows without an id share one entry, whose sign is their number
        nameless = changes.where("doc_id is null and tokens is not null").groupBy("doc_id", *GROUP, "tokens").agg(
            F.count("*").alias("sign")
        )
        latest = changes.where("doc_id is not null").groupBy(*key).agg(F.max(F.struct(
            F.col("tokens").isNotNull().alias("present"), "tokens", "source", "lang"
        )).alias("c")).select(*key, "c.source", "c.lang", "c.tokens")
        new = latest.where("tokens is not null").withColumn("sign", F.lit(1))
        held = self.entries().groupBy("doc_id", *GROUP, "tokens").agg(F.sum("sign").alias("sign")).where("sign != 0")
        same = [F.col("h." + c).eqNullSafe(F.col("c." + c)) for c in key]
        back = held.alias("h").join(latest.select(*key).alias("c"), same, "left_semi").withColumn("sign", -F.col("sign"))
        columns = ["doc_id", *GROUP, F.col("sign").cast("int").alias("sign"), "tokens"]
        folder = f"{self.folder}/batch={batch_id}/{uuid.uuid4()}"
        new.select(*columns).unionByName(back.select(*columns)).unionByName(nameless.select(*columns)).write.parquet(f"{folder}/entries")
        written = self.spark.read.schema(self.SCHEMA).parquet(f"{folder}/entries")
        written.groupBy(*GROUP).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
        ).write.parquet(f"{folder}/changes")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups that emptied are left out."""
        return self._read("changes", self.CHANGES).groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        ).where("documents != 0")
