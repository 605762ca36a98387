"""Half-open time intervals: free gaps inside a window, and overlap joins.

Busy entries meet their working window through an equi-join on (person, calendar
date) plus a range predicate, never a per-person product. Gaps come from one
ordered window per (person, day); overlaps between two interval lists use hour
buckets as the equi-key, so each interval meets only intervals near it in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _dates(start, end):
    """Calendar dates touched by [start, end)."""
    last = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.sequence(F.to_date(start), F.greatest(F.to_date(start), last))


def free_intervals(windows: DataFrame, busy: DataFrame, key: str = "person_id", day: str = "work_day",
                   start: str = "day_start", end: str = "day_end",
                   busy_start: str = "slot_start", busy_end: str = "slot_end") -> DataFrame:
    """Gaps of positive length inside each [start, end) window not covered by busy entries.

    Entries with end <= start are ignored; entries are clipped to the window and merged
    when they overlap or touch. Returns key, day, free_start, free_end.
    """
    win = windows.select(key, day, start, end).distinct()
    valid = busy.filter(F.col(busy_end) > F.col(busy_start)).select(
        F.col(key), F.col(busy_start).alias("_bs"), F.col(busy_end).alias("_be")
    ).distinct()
    win_d = win.withColumn("_d", F.explode(_dates(F.col(start), F.col(end))))
    busy_d = valid.withColumn("_d", F.explode(_dates(F.col("_bs"), F.col("_be"))))
    hits = win_d.join(busy_d, [key, "_d"]).filter((F.col("_bs") < F.col(end)) & (F.col("_be") > F.col(start)))
    clipped = hits.select(
        key, day, start, end,
        F.greatest(F.col("_bs"), F.col(start)).alias("_s"),
        F.least(F.col("_be"), F.col(end)).alias("_e"),
    ).distinct()
    order = Window.partitionBy(key, day).orderBy("_s", "_e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gaps = clipped.withColumn("_prev", F.coalesce(F.max("_e").over(before), F.col(start)))
    inner = gaps.filter(F.col("_s") > F.col("_prev")).select(
        key, day, F.col("_prev").alias("free_start"), F.col("_s").alias("free_end")
    )
    last = clipped.groupBy(key, day, end).agg(F.max("_e").alias("_last"))
    tail = last.filter(F.col(end) > F.col("_last")).select(key, day, F.col("_last").alias("free_start"), F.col(end).alias("free_end"))
    empty = win.join(clipped.select(key, day).distinct(), [key, day], "left_anti").filter(F.col(end) > F.col(start)).select(
        key, day, F.col(start).alias("free_start"), F.col(end).alias("free_end")
    )
    return inner.unionByName(tail).unionByName(empty)


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of [ls, le) and [rs, re) intervals with equal keys that overlap, as
    [max(starts), min(ends)). Inputs carry columns ls, le and rs, re."""
    def buckets(s, e):
        first = F.floor(F.unix_seconds(s) / bucket_seconds)
        last = F.floor((F.unix_seconds(e) - 1) / bucket_seconds)
        return F.sequence(first.cast("long"), F.greatest(first, last).cast("long"))

    lb = left.withColumn("_k", F.explode(buckets(F.col("ls"), F.col("le"))))
    rb = right.withColumn("_k", F.explode(buckets(F.col("rs"), F.col("re"))))
    pairs = lb.join(rb, [*keys, "_k"]).filter((F.col("ls") < F.col("re")) & (F.col("le") > F.col("rs")))
    pairs = pairs.drop("_k").distinct()
    return pairs.withColumns({
        "slot_start": F.greatest("ls", "rs"),
        "slot_end": F.least("le", "re"),
    })
