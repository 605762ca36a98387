"""Utility jobs: series quantiles, weighted slices, and calendar free time.

Quantiles come from a distributed sort (no group is held in memory) and weighted
slices from a running weight sum whose slices are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.grouped import group_quantiles_exact, running_sum
from hearth.operators.intervals import free_intervals, overlap_join
from hearth.sources.tables import load


def series_quantiles(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Percentiles 1..n of each series' values (weights ignored), interpolated between order statistics."""
    df = load(spark, base_dir, "weighted_values", ["series", "val"])
    return group_quantiles_exact(df, "series", "val", [k / n for k in range(1, n + 1)])


def series_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000, small: int = 1000) -> DataFrame:
    """Deciles per series within a rank error of 0.01.

    Large series use mergeable quantile sketches (one aggregation pass, rank error
    1/accuracy plus at most 1/n from the discrete pick). Series of at most `small`
    values, where 1/n is too coarse, take the nearest rank from their sorted values,
    which are few by construction.
    """
    df = load(spark, base_dir, "weighted_values", ["series", "val"]).filter(F.col("val").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    sizes = df.groupBy("series").agg(F.count(F.lit(1)).alias("_n"))
    sized = df.join(sizes, "series")
    big = sized.filter(F.col("_n") > small).groupBy("series").agg(F.percentile_approx("val", probs, accuracy).alias("_q"))
    few = sized.filter(F.col("_n") <= small).groupBy("series", "_n").agg(F.sort_array(F.collect_list("val")).alias("_v"))
    picks = [
        F.element_at("_v", F.greatest(F.lit(1), F.round(F.lit(p) * F.col("_n")).cast("int"))) for p in probs
    ]
    few = few.select("series", F.array(*picks).alias("_q"))
    q = big.unionByName(few)
    return q.select("series", F.posexplode("_q").alias("_i", "value")).select(
        "series", (F.col("_i") + 1).cast("int").alias("k"), "value"
    )


def weighted_slices(df: DataFrame, group: str, value: str, weight: str, order_tiebreak: str, n: int = 100) -> DataFrame:
    """Cut each group's total weight into n equal slices: the weighted mean of each slice
    (rows straddling a boundary are split) and the value at its weight midpoint."""
    rows = df.filter(F.col(value).isNotNull() & F.col(weight).isNotNull()).select(
        group, F.col(value).cast("double").alias("_v"), F.col(weight).cast("double").alias("_w"), order_tiebreak
    )
    cum = running_sum(rows, [group], ["_v", order_tiebreak], "_w", "_cum")
    totals = rows.groupBy(group).agg(F.sum("_w").alias("_total")).filter(F.col("_total") > 0)
    cum = cum.join(totals, group).withColumn("_step", F.col("_total") / n)
    lo = F.greatest(F.lit(1), F.floor((F.col("_cum") - F.col("_w")) / F.col("_step")).cast("int"))
    hi = F.least(F.lit(n), F.ceil(F.col("_cum") / F.col("_step")).cast("int") + 1)
    spread = cum.filter(lo <= hi).withColumn("slice", F.explode(F.sequence(lo, hi)))
    j = F.col("slice")
    overlap = F.greatest(
        F.lit(0.0),
        F.least(F.col("_cum"), j * F.col("_step")) - F.greatest(F.col("_cum") - F.col("_w"), (j - 1) * F.col("_step")),
    )
    mid = (j - F.lit(0.5)) * F.col("_step")
    out = spread.groupBy(group, "slice").agg(
        (F.sum(F.col("_v") * overlap) / F.first("_step")).alias("mean_value"),
        F.min(F.when(F.col("_cum") >= mid, F.col("_v"))).alias("median_value"),
    )
    return out.select(group, F.col("slice").cast("int"), "mean_value", "median_value")


def series_weighted_slices(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    df = load(spark, base_dir, "weighted_values", ["obs_id", "series", "val", "wgt"])
    return weighted_slices(df, "series", "val", "wgt", "obs_id", n)


def free_time_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    hours = load(spark, base_dir, "work_hours")
    busy = load(spark, base_dir, "busy_slots", ["person_id", "slot_start", "slot_end"])
    return free_intervals(hours, busy)


def meeting_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common free windows of both people on the requested day, at least the wanted length."""
    requests = load(spark, base_dir, "meeting_requests")
    free = free_time_slots(spark, base_dir)
    a = requests.join(
        free.select(F.col("person_id").alias("person_a"), "work_day", F.col("free_start").alias("ls"), F.col("free_end").alias("le")),
        ["person_a", "work_day"],
    ).select("request_id", "minutes", "ls", "le")
    b = requests.join(
        free.select(F.col("person_id").alias("person_b"), "work_day", F.col("free_start").alias("rs"), F.col("free_end").alias("re")),
        ["person_b", "work_day"],
    ).select("request_id", "rs", "re")
    pairs = overlap_join(a, b, ["request_id"])
    length_ok = (F.unix_micros("slot_end") - F.unix_micros("slot_start")) >= F.col("minutes").cast("long") * 60_000_000
    return pairs.filter(length_ok).select("request_id", "slot_start", "slot_end").distinct()
