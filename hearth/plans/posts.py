"""Forum post jobs: normalisation, de-duplication, verdict selection and text encoding.

Vocabulary work is one distributed count; the capped vocabulary (at most a few
thousand words, a proven bound) is then inlined as a literal map so that encoding
each post is a row-local expression with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import utc_date

from hearth.functions.text import lookup_ids, pad_tail, strip_ws, tokens
from hearth.operators.grouped import global_rank
from hearth.session import stable_path
from hearth.sources.store import read_current, replace_table
from hearth.sources.tables import load

MAIN_FORUM = "am_i_wrong_here"
VERDICT_TAGS = ["not wrong", "wrong", "everyone wrong", "nobody wrong"]
# Verdict tags collapsed to two classes.
TWO_CLASS = {"not wrong": "not wrong", "nobody wrong": "not wrong", "wrong": "wrong", "everyone wrong": "wrong"}
VOCAB_SIZE = 2999
SEQUENCE_LENGTH = 1000
NORMALISED = ["created", "text", "tag", "forum", "post_id", "title"]


def normalise(df: DataFrame) -> DataFrame:
    """Epoch seconds to a UTC timestamp, newlines deleted from the body, lower-cased title
    and tag (a missing tag is 'none'); forum and id unchanged."""
    return df.select(
        F.timestamp_seconds(F.col("created_utc")).alias("created"),
        F.replace(F.col("selftext"), F.lit("\n"), F.lit("")).alias("text"),
        F.coalesce(F.lower(F.col("link_flair_text")), F.lit("none")).alias("tag"),
        F.col("forum"),
        F.col("post_id"),
        F.lower(F.col("title")).alias("title"),
    )


def normalised_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir, "posts", ["post_id", "forum", "created_utc", "title", "selftext", "link_flair_text"])
    return normalise(raw).distinct()


def verdict_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised tuples of the main forum carrying one of the four verdicts."""
    raw = load(spark, base_dir, "posts", ["post_id", "forum", "created_utc", "title", "selftext", "link_flair_text"])
    raw = raw.filter(F.col("forum") == MAIN_FORUM)
    df = normalise(raw).filter(F.col("tag").isin(VERDICT_TAGS))
    return df.distinct()


def full_text(df: DataFrame) -> Column:
    """Title and body joined by a space; null when the body is null."""
    return F.concat(F.col("title"), F.lit(" "), F.col("text"))


def ingest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Normalise and de-duplicate posts, then replace the stored posts table atomically."""
    df = normalised_posts(spark, base_dir).select(*NORMALISED)
    root = table_root or stable_path(spark, "posts")
    replace_table(df, root)
    return read_current(spark, root)


def extract_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = verdict_posts(spark, base_dir)
    return df.select("post_id", "created", "text", F.col("tag").alias("flair"), "title")


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    df = verdict_posts(spark, base_dir)
    label = F.create_map(*[F.lit(x) for kv in TWO_CLASS.items() for x in kv])[F.col("tag")]
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    labels = sorted(set(TWO_CLASS.values()))
    ids = F.create_map(*[F.lit(x) for i, v in enumerate(labels) for x in (v, i)])
    return counts.select(
        "label", ids[F.col("label")].cast("int").alias("label_id"), "rows",
        (F.lit(float(total)) / F.col("rows")).alias("weight"),
    )


def top_words(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Most frequent raw words: split on single spaces only (empty words count), lower-cased."""
    df = verdict_posts(spark, base_dir)
    text = strip_ws(F.concat_ws(" ", F.col("title"), F.col("text")))
    words = df.select(F.explode(F.split(text, " ")).alias("w")).select(F.lower("w").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)
    rows = top.collect()
    out = [(i + 1, r["word"], r["occurrences"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "rank int, word string, occurrences bigint")


def _tokens(df: DataFrame) -> Column:
    return F.coalesce(tokens(full_text(df)), F.array().cast("array<string>"))


def vocabulary_table(posts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Token counts over the given posts, ranked by count then token; index from 1."""
    toks = posts.select(F.explode(_tokens(posts)).alias("word"))
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(size).collect()
    rows = [(r["word"], r["occurrences"], i + 1) for i, r in enumerate(top)]
    return posts.sparkSession.createDataFrame(rows, "word string, occurrences bigint, index int")


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_table(verdict_posts(spark, base_dir))


def encode(posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(post_id, flair, ids): each post's in-vocabulary token ids in text order."""
    return posts.select("post_id", F.col("tag").alias("flair"), lookup_ids(_tokens(posts), vocab).alias("ids"))


def sequences(spark: SparkSession, base_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    posts = verdict_posts(spark, base_dir)
    enc = encode(posts, vocabulary_table(posts))
    return enc.select("post_id", "flair", pad_tail(F.col("ids"), length).alias("seq"))


def bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = verdict_posts(spark, base_dir)
    enc = encode(posts, vocabulary_table(posts))
    return enc.select("post_id", "flair", F.array_sort(F.array_distinct("ids")).alias("word_ids"))


def balance_classes(spark: SparkSession, base_dir: str, ratio: float = 1.5, majority: str = "not wrong") -> DataFrame:
    """Keep at most ratio x the second-largest class of the majority verdict, dropping its
    later posts (by post id, creation, body, title); other verdicts are kept whole."""
    posts = verdict_posts(spark, base_dir)
    counts = {r["tag"]: r["n"] for r in posts.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    ordered = sorted(counts.values(), reverse=True)
    own = counts.get(majority, 0)
    if len(ordered) < 2:
        cap = own
    else:
        cap = min(round(ratio * ordered[1]), own)
    others = posts.filter(F.col("tag") != majority).select("post_id", "tag")
    mine = posts.filter(F.col("tag") == majority)
    order = [F.col("post_id"), F.col("created"), F.col("text").asc_nulls_last(), F.col("title").asc_nulls_last()]
    ranked = global_rank(mine, order, "_r")
    kept = ranked.filter(F.col("_r") <= cap).select("post_id", "tag")
    return others.unionByName(kept)


LETTERS = [chr(c) for c in range(ord("a"), ord("z") + 1)]


def _letter_batches(batches):
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        col = batch.column(0)
        counts = []
        for x in LETTERS:
            n = pc.sum(pc.count_substring(col, x)).as_py() or 0
            n += pc.sum(pc.count_substring(col, x.upper())).as_py() or 0
            counts.append(pa.array([n], pa.int64()))
        yield pa.RecordBatch.from_arrays(counts, names=LETTERS)


def letter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-insensitive a-z counts over every post body, 26 rows, zeros included.

    Each Arrow batch of bodies is counted with vectorised substring counts, one small
    row of 26 partial sums per batch, which Spark then adds up.
    """
    from hearth.session import ship_package

    ship_package(spark)
    text = load(spark, base_dir, "posts", ["selftext"]).select("selftext")
    letters = LETTERS
    partial = text.mapInArrow(_letter_batches, ", ".join(f"{x} long" for x in letters))
    wide = partial.agg(*[F.sum(x).alias(x) for x in letters])
    long = wide.unpivot([], letters, "letter", "occurrences")
    return long.select("letter", F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"))


def monthly_distinct_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posts per forum and UTC month; partial sketches
    merge map-side, so a forum with a third of all posts costs one small sketch per task."""
    df = load(spark, base_dir, "posts", ["forum", "created_utc", "post_id"])
    month = F.trunc(utc_date("created_utc"), "month")
    return df.groupBy("forum", month.alias("month")).agg(
        F.approx_count_distinct("post_id", rsd).cast("bigint").alias("approx_posts")
    )
