"""Document fingerprints by winnowing, and each document's likeness to its neighbour."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import ascii_lower, let, shingle_hashes

#: Documents per bucket when each is paired with the next.
BUCKET_ROWS = 2000


LOW = (1 << 31) - 1
#: Runs of up to 24 non-space characters, and each character of longer ones.
WORDS = r"(?<!\S)\S{1,24}+(?!\S)|\S"


def winnow_keys(text: Column, gram: int = 5, window: int = 6) -> Column:
    """Selected hashes of a text in text order, each one number with its position.

    Words are runs of non-space characters, lower-cased for A-Z. Runs of over 24, as in texts written
    without spaces, count character by character, so that what comes before them moves no cut. Of every `window`
    consecutive hashes of `gram` words the smallest is kept, the rightmost of equal ones. So
    two texts that share gram + window - 1 words in a row share a hash. A text with fewer
    words has one hash; a blank or null one has none.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))

    def ranked(hashes: Column) -> Column:
        # hash first, then the position counted from the end, so that a minimum takes the rightmost tie
        return F.transform(hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 31).bitwiseOR(F.lit(LOW) - i))

    def minima(keys: Column) -> Column:
        last = F.greatest(F.size(keys) - window + 1, F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(keys, i, window))))

    return let(let(shingle_hashes(words, gram), ranked), lambda k: F.when(F.size(k) > 0, minima(k)).otherwise(k))


def selected(keys: Column) -> Column:
    """Selection keys as an array of (position, hash)."""
    return F.transform(keys, lambda k: F.struct(
        (F.lit(LOW) - k.bitwiseAND(LOW)).cast("int").alias("position"), F.shiftright(k, 31).cast("int").alias("hash")
    ))


def fingerprint_text(chosen: Column) -> Column:
    """The selected hashes in text order, eight hex digits each."""
    return F.array_join(F.transform(chosen, lambda s: F.lpad(F.lower(F.hex(s["hash"])), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two arrays of selection keys; 1 for two empty ones."""
    left, right = (F.transform(keys, lambda k: F.shiftright(k, 31)) for keys in (left, right))
    shared, every = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(every == 0, 1.0).otherwise(shared / F.greatest(every, F.lit(1)))


def _bucket(value: Column, bounds: list[int]) -> Column:
    """Number of bounds below a value, by a search in two steps."""
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    below = lambda bound: bound < value
    outer = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), below))
    inner = F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), outer)
    return F.least(outer * width + F.coalesce(F.size(F.filter(inner, below)), F.lit(0)), F.lit(len(bounds)))


def beside_neighbours(rows: DataFrame, id_col: str) -> DataFrame:
    """Shuffle rows into buckets of neighbouring ids, adding `bucket` and `visitor`.

    The first row by falling id of each bucket also visits the bucket before it, and that of
    the highest the lowest, so every row has the next one at hand and no task sees all rows.
    """
    count, top = rows.agg(F.count("*"), F.max(id_col)).first()
    parts = max(1, count // BUCKET_ROWS)
    asked = [p / parts for p in range(1, parts)]
    bounds = sorted({int(b) for b in rows.approxQuantile(id_col, asked, 0.1 / parts)} - {top}) if asked else []
    bucket = _bucket(F.col(id_col), bounds)
    # one number per bucket: a row for every BUCKET_ROWS documents
    heads = rows.groupBy(bucket.alias("bucket")).agg(F.max(id_col).alias("head_id"))
    visits = F.when(
        F.col(id_col).eqNullSafe(F.col("head_id")), F.array(F.col("bucket"), (F.col("bucket") + 1) % (len(bounds) + 1))
    ).otherwise(F.array("bucket"))
    placed = rows.withColumn("bucket", bucket).join(F.broadcast(heads), "bucket")
    return placed.select(*rows.columns, F.posexplode(visits).alias("visitor", "bucket")).repartition("bucket")


def with_next(rows: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Add `next`, a struct of columns of the next row by falling id, to rows beside their neighbours.

    The highest id follows the lowest. Null ids come last; equal ids follow by their columns' hash.
    """
    order = Window.partitionBy("bucket").orderBy("visitor", F.col(id_col).desc_nulls_last(), F.xxhash64(*columns))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("visitor = 0").drop("visitor", "bucket")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited form that ends like the next document begins.

    The edited text replaces the last half of the code points (rounded down) by as many from
    the start of the next document by falling id, or by all it has. Null texts count as empty.
    Returns one row per input row: id, n_chars, edited (the text), selected and
    edited_selected ((position, hash) arrays), near_edited and near_next.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # texts are winnowed after the shuffle, which then moves nothing but them
    prints = beside_neighbours(rows, "id").withColumn("keys", winnow_keys(F.col("text")))
    paired = with_next(prints, "id", "text", "keys").withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring(F.col("next.text"), F.lit(1), half)
    )
    paired = paired.withColumn("edited", edited).withColumn("edited_keys", winnow_keys(F.col("edited")))
    return paired.select(
        F.col("id").alias(id_col), "n_chars", "edited", selected(F.col("keys")).alias("selected"),
        selected(F.col("edited_keys")).alias("edited_selected"),
        likeness(F.col("keys"), F.col("edited_keys")).alias("near_edited"),
        likeness(F.col("keys"), F.col("next.keys")).alias("near_next"),
    )
