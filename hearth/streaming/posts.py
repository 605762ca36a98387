"""Structured Streaming jobs over arriving post files.

Both jobs read a folder of post files as a stream (files in any order and any number
of micro-batches) and keep their state in checkpointed progress plus stored tables in
the shared folder, so a stop and restart resumes exactly where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.columns import utc_date

from hearth.session import output_path
from hearth.sources.store import merge_into_partitions, read_partitioned
from hearth.sources.tables import SCHEMAS

POST_COLUMNS = ["post_id", "forum", "created", "fetched_at", "title", "text", "tag"]
#: Files of a stored table that are read at once; each batch costs some seconds, whatever its size.
TABLE_FILES = 64
VERSIONS = ("post_id string, feed string, fetched_at timestamp, flair_raw string, created timestamp, text string, "
            "tag string, forum string, title string")


def post_stream(spark: SparkSession, source_dir: str, glob: str = "posts*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Posts of all files in `source_dir` that match `glob`, and of all files inside folders that match it."""
    return (
        spark.readStream.schema(SCHEMAS["posts"])
        .option("maxFilesPerTrigger", files_per_batch)
        # braces make any name a pattern; a plain path would have to be a folder
        .parquet(f"{source_dir.rstrip('/')}/{{{glob}}}")
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    )


def versioned(df: DataFrame) -> DataFrame:
    """Normalised rows plus the fields that decide which version of a post is latest."""
    return df.select(
        "post_id", "feed", "fetched_at", F.col("link_flair_text").alias("flair_raw"),
        F.timestamp_seconds(F.col("created_utc")).alias("created"),
        F.replace(F.col("selftext"), F.lit("\n"), F.lit("")).alias("text"),
        F.coalesce(F.lower(F.col("link_flair_text")), F.lit("none")).alias("tag"),
        "forum", F.lower(F.col("title")).alias("title"),
    )


def latest_per_post(rows: DataFrame) -> DataFrame:
    """One row per post: greatest fetched_at, then feed, then raw flair (null lowest);
    remaining ties broken on the other columns so reruns agree."""
    cols = rows.columns
    order = F.struct("fetched_at", "feed", "flair_raw", "title", "text", "created", "forum")
    best = rows.groupBy("post_id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("_r.*")


def append_batches(stream: DataFrame, table_root: str, checkpoint: str, rows) -> None:
    """Append `rows` of every waiting micro-batch to a stored table, from where the last run stopped."""
    def append(batch: DataFrame, batch_id: int) -> None:
        rows(batch).write.mode("append").parquet(table_root)

    query = (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_latest(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                  glob: str = "posts*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Stream posts into a stored table and return the latest version of each post.

    A batch appends its own latest versions and leaves older files alone; reading keeps the
    greatest version of every post. So a batch that runs twice changes nothing, and the cost of
    a batch depends on its size, not on that of the table.
    """
    append_batches(post_stream(spark, source_dir, glob, files_per_batch), table_root, checkpoint,
                   lambda batch: latest_per_post(versioned(batch)))
    return latest_per_post(spark.read.schema(VERSIONS).parquet(table_root)).select(*POST_COLUMNS)


def verdict_pulls(rows: DataFrame) -> DataFrame:
    """One row per post and time of pull: the greatest feed's, then the greatest flair (null lowest)."""
    best = F.max(F.struct("feed", "link_flair_text")).alias("r")
    return rows.groupBy("post_id", "fetched_at").agg(best).select("post_id", "fetched_at", "r.*")


def verdict_periods(pulls: DataFrame) -> DataFrame:
    """Periods in which a post kept one verdict, numbered from 1; the last one is open."""
    tag = F.coalesce(F.trim(F.lower("link_flair_text")), F.lit("none"))
    by_time = Window.partitionBy("post_id").orderBy("fetched_at")
    rows = verdict_pulls(pulls).select("post_id", "fetched_at", tag.alias("tag"))
    starts = rows.withColumn("before", F.lag("tag").over(by_time)).filter(~F.col("tag").eqNullSafe(F.col("before")))
    return starts.select(
        "post_id", F.row_number().over(by_time).alias("period"), "tag", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
    )


def verdict_history(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                    glob: str = "posts*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Stream pulls into a stored history and return the periods of every post's verdicts.

    The table is a set of pulls: a batch only appends its own, and repeats collapse on reading.
    So a batch that runs twice, or half and then again, changes nothing, late pulls take
    their place by time, and no batch rewrites what is stored.
    """
    append_batches(post_stream(spark, source_dir, glob, files_per_batch), table_root, checkpoint, verdict_pulls)
    stored = "post_id string, fetched_at timestamp, feed string, link_flair_text string"
    return verdict_periods(spark.read.schema(stored).parquet(table_root))


def daily_distinct_counts(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                          glob: str = "posts*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Distinct posts per forum and UTC creation day, as a stream.

    Files may arrive in any order, so no event-time watermark can safely expire a
    day: duplicates are dropped by Spark's state store keyed by (forum, day, post_id)
    (RocksDB-backed, so it may exceed memory), and the per-(forum, day) counts live in
    a second state store. Updated counts are merged into the stored table after every
    micro-batch.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(key, "") or ""):
        # The in-memory default would hold every seen post id on the heap.
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = post_stream(spark, source_dir, glob, files_per_batch).select(
        "forum", "post_id", utc_date("created_utc").alias("day")
    )
    counts = stream.dropDuplicates(["forum", "day", "post_id"]).groupBy("forum", "day").count()

    def keep_latest(rows: DataFrame) -> DataFrame:
        # Counts only grow, so the largest stored count of a (forum, day) is the current one.
        return rows.groupBy("forum", "day", "month").agg(F.max("posts").alias("posts"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("forum", "day", F.col("count").alias("posts"), F.trunc("day", "month").alias("month"))
        merge_into_partitions(fresh, table_root, "month", keep_latest, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_partitioned(spark, table_root).select("forum", "day", "posts")


def stream_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored post table into a fresh upserted table and return it."""
    return upsert_latest(spark, base_dir, output_path(spark, "posts_latest"), output_path(spark, "posts_latest_ckpt"),
                         glob="posts.parquet", files_per_batch=TABLE_FILES)


def daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_distinct_counts(spark, base_dir, output_path(spark, "posts_daily"), output_path(spark, "posts_daily_ckpt"),
                                 glob="posts.parquet", files_per_batch=TABLE_FILES)


def verdict_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored post table into a fresh verdict history and return its periods."""
    return verdict_history(spark, base_dir, output_path(spark, "post_verdicts"), output_path(spark, "post_verdicts_ckpt"),
                           glob="posts.parquet", files_per_batch=TABLE_FILES)
