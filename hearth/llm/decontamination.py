"""Benchmark passages in documents, by SimHash of item-sized windows and exact shingle similarity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage, let, shingle_hashes, words_of

SHINGLE = 5
#: Most benchmark shingles that are broadcast; beyond that they're joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def word_simhash(words: Column) -> Column:
    """64-bit SimHash of a word array; each word weighs as often as it occurs."""
    def has_bit(b: int) -> Callable[[Column], Column]:
        return lambda h: F.shiftrightunsigned(h, b).bitwiseAND(1) == 1

    def votes(hashes: Column) -> Column:
        ones = [F.size(F.filter(hashes, has_bit(b))) for b in range(64)]
        marks = [F.when(n * 2 > F.size(hashes), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(0) for b, n in enumerate(ones)]
        return F.aggregate(F.array(*marks), F.lit(0).cast("long"), lambda a, m: a.bitwiseOR(m))

    return let(F.transform(words, lambda w: F.xxhash64(w)), votes)


def _blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint in radius + 1 blocks: two within the radius have an equal block."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(edges, edges[1:])
    ])


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", radius: int = 20, similarity: float = 0.8,
) -> DataFrame:
    """Find benchmark items that stand in documents, whole or slightly changed.

    A window is as many words as an item has. Windows are laid wherever a document shares a
    five-word shingle with an item, at the item's own place; all others have similarity zero.
    Their SimHash fingerprints meet those of items of the same size by multi-index blocks,
    which lose no pair within `radius` bits, and such pairs are verified by the exact
    similarity of their shingles, weighted by how often each occurs.

    The default radius leaves room for edits at the threshold: they move six to eight bits on
    average. Returns (id, item id, word_start, similarity), the best window for each document
    and item. Null and blank texts match nothing, nor do items under five words, which have
    no shingle. Rows that repeat an id count as one document; null ids are left out.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = cut_lineage(
        items.where(F.size("words") >= SHINGLE).withColumn("shingles", shingle_hashes(F.col("words"), SHINGLE))
        .select("item", F.size("words").alias("length"), "shingles", word_simhash(F.col("words")).alias("print"))
    )
    marks = items.select("length", F.posexplode("shingles").alias("item_at", "hash")).distinct()
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts = texts.withColumn("version", F.xxhash64("text"))
    shingles = F.posexplode(shingle_hashes(words_of(F.col("text")), SHINGLE)).alias("at", "hash")
    starts = cut_lineage(
        texts.select("id", "version", shingles).join(marks, "hash")
        .select("id", "version", "length", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start")).distinct()
    )
    found = starts.groupBy("id", "version").agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    windows = texts.join(found, ["id", "version"]).select("id", words_of(F.col("text")).alias("words"), "windows")
    cut = F.explode(F.expr("transform(windows, w -> struct(w.start, w.length, slice(words, w.start + 1, w.length) as words))"))
    windows = windows.select("id", cut.alias("w")).select("id", "w.*")
    windows = cut_lineage(windows.select(
        F.xxhash64("words").alias("window"), "id", "start", "length", shingle_hashes(F.col("words"), SHINGLE).alias("shingles"),
        word_simhash(F.col("words")).alias("print"),
    ))

    left = windows.select("id", "start", "window", "length", "print", F.posexplode(_blocks("print", radius)).alias("block", "bits"))
    right = items.select("item", "length", F.col("print").alias("item_print"), F.posexplode(_blocks("print", radius)).alias("block", "bits"))
    near = left.join(right, ["length", "block", "bits"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = near.select("id", "start", "window", "item").distinct()

    pair, place = ["id", "start", "window", "item"], ["id", "start", "window"]
    here = near.join(windows.select(*place, "shingles").dropDuplicates(place), place)
    here = here.select(*pair, F.explode("shingles").alias("hash"), F.lit(1).alias("here"), F.lit(0).alias("there"))
    there = near.join(items.select("item", "shingles"), "item")
    there = there.select(*pair, F.explode("shingles").alias("hash"), F.lit(0).alias("here"), F.lit(1).alias("there"))
    counts = here.unionByName(there).groupBy(*pair, "hash").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    alike = F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))
    scored = counts.groupBy(*pair).agg(alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return scored.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col),
        (-F.col("best.back")).alias("word_start"), F.col("best.similarity").alias("similarity"),
    )
