"""Group-wise and order-dependent operators written to scale.

Nothing here runs an unpartitioned window over a large input: global orders are
built from hash buckets or range partitions plus a small table of offsets, and
per-group statistics are aggregated first and joined back, so a hot group is
combined map-side instead of being pulled into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Above this many distinct values per group, exact quantiles switch from the in-memory
# percentile aggregate (a value -> count map per group) to a distributed sort.
DISTINCT_IN_MEMORY = 200_000


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles (position p*(n-1)) of a column, as a short list.

    The distinct count is estimated first; few distinct values use Spark's exact
    percentile aggregate, many use a distributed sort (see `group_quantiles_exact`), so
    no task ever holds an unbounded set of values. Only len(probs) numbers reach the driver.
    """
    one = df.select(F.lit(0).alias("_g"), F.col(col).cast("double").alias("_v"))
    got = {r["k"]: r["value"] for r in group_quantiles_exact(one, "_g", "_v", probs).collect()}
    return [got.get(i + 1) for i in range(len(probs))]


def count_below(c: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value: right-closed bins, minimum in bin 0."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(c > F.lit(e), 1).otherwise(0)
    return F.when(c.isNotNull(), total)


def quantile_bins(df: DataFrame, col: str, n: int = 5, out_col: str = "bin") -> DataFrame:
    """Bins 0..n-1 cut at interpolated quantiles; equal values share a bin; null stays null.

    Raises ValueError when two edges coincide, as the bins would not be distinct.
    """
    probs = [i / n for i in range(n + 1)]
    edges = exact_quantiles(df, col, probs)
    if any(e is None for e in edges):
        return df.withColumn(out_col, F.lit(None).cast("int"))
    if len(set(edges)) != len(edges):
        raise ValueError(f"quantile edges of {col} are not unique: {edges}")
    return df.withColumn(out_col, count_below(F.col(col), edges[1:-1]).cast("int"))


def group_stat_join(df: DataFrame, keys: Sequence[str], stats: dict[str, Column]) -> DataFrame:
    """Aggregate per group, then join the small per-group table back onto the rows.

    The aggregate is combined map-side, so a group holding a third of all rows costs
    no more than any other; AQE broadcasts the group table when its measured size is small.
    """
    per_group = df.groupBy(*keys).agg(*[v.alias(k) for k, v in stats.items()])
    return df.join(per_group, on=list(keys), how="left")


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def hash_split(df: DataFrame, id_col: str, test_fraction: float, seed: int, out_col: str = "split") -> DataFrame:
    """'train'/'test' by a hash of (seed, id): stable under reruns and repartitioning,
    and independent of every other column."""
    u = hash_unit(seed, id_col)
    return df.withColumn(out_col, F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def stratified_folds(
    df: DataFrame,
    id_col: str,
    label_col: str,
    k: int = 5,
    repeats: int = 1,
    seed: int = 0,
    buckets: int = 1024,
    repeat_col: str = "repeat",
    fold_col: str = "fold",
) -> DataFrame:
    """Repeated stratified k-fold assignment with fold sizes per label differing by at most 1.

    Each repeat shuffles rows by a hash of (seed, repeat, id). Rows are dealt to folds in
    that order within their label. The order is realised without a global window: rows
    fall into hash buckets, a small (repeat, label, bucket) count table gives each bucket
    its offset, and a row's index is that offset plus its rank inside the bucket.
    """
    rep = df.withColumn(repeat_col, F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    h = F.xxhash64(F.lit(seed), F.col(repeat_col), F.col(id_col))
    rep = rep.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = rep.groupBy(repeat_col, label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(repeat_col, label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # (repeats x labels x buckets) rows: a proven small bound, safe to broadcast.
    rep = rep.join(F.broadcast(offsets), on=[repeat_col, label_col, "_b"], how="left")
    inner = Window.partitionBy(repeat_col, label_col, "_b").orderBy("_h", id_col)
    idx = F.col("_off") + F.row_number().over(inner) - 1
    return rep.withColumn(fold_col, F.pmod(idx, F.lit(k)).cast("int")).drop("_h", "_b", "_off")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partition_cols: Sequence[str] = ()) -> DataFrame:
    """1-based row number in a total order, optionally restarting per partition column value.

    A range-partitioned sort, the position of each row inside its sorted partition and a
    small per-partition count table give the global position with no single-task window.
    The order must be total (break every tie) so reruns agree.
    """
    keys = [F.col(c) for c in partition_cols] + list(order)
    sorted_df = df.sort(*keys).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33)))
    spark = df.sparkSession
    from hearth.session import shared_dir

    shared_dir(spark)
    pinned = sorted_df.checkpoint(eager=True)
    part_cols = list(partition_cols)
    # Per (partition value, spark partition): first local index and count.
    stats = pinned.groupBy(*part_cols, "_pid").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*part_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if part_cols else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per (value, spark partition): bounded by the partition count times the values.
    out = pinned.join(F.broadcast(stats.drop("_n")), on=[*part_cols, "_pid"], how="left")
    out = out.withColumn(rank_col, (F.col("_off") + F.col("_local") - F.col("_first") + 1).cast("long"))
    return out.drop("_pid", "_local", "_first", "_off")


def running_sum(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], value_col: str, out_col: str = "cum") -> DataFrame:
    """Running sum of `value_col` per partition value in a total order (ROWS frame).

    A range-partitioned sort splits even a huge partition value over many tasks; each
    task's slice gets a local running sum, and a small table of slice totals supplies
    the offset of every slice. The order columns must make the order total.
    """
    from hearth.session import shared_dir

    shared_dir(df.sparkSession)
    keys = [*partition_cols, *order_cols]
    pinned = df.sort(*keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(*partition_cols, "_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pinned.withColumn("_local", F.sum(value_col).over(local_w))
    totals = pinned.groupBy(*partition_cols, "_pid").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0.0))).drop("_t")
    # One row per (partition value, slice): bounded by values x slices, broadcast.
    out = local.join(F.broadcast(offsets), on=[*partition_cols, "_pid"], how="left")
    return out.withColumn(out_col, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")


def group_quantiles_exact(df: DataFrame, group: str, value: str, probs: Sequence[float],
                          distinct_in_memory: int = DISTINCT_IN_MEMORY) -> DataFrame:
    """Exact interpolated quantiles (position p*(n-1)) per group, without holding a large group in memory.

    When every group has few distinct values (estimated first), Spark's exact percentile
    aggregate is used. Otherwise values are ranked with a distributed sort and only the
    two order statistics around each requested position are picked out by a join on
    (group, rank).
    """
    vals = df.filter(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    widest = vals.groupBy(group).agg(F.approx_count_distinct("_v").alias("_d")).agg(F.max("_d")).first()[0]
    if widest is not None and widest <= distinct_in_memory:
        q = vals.groupBy(group).agg(F.percentile("_v", F.lit([float(p) for p in probs])).alias("_q"))
        return q.select(group, F.posexplode("_q").alias("_i", "value")).select(
            group, (F.col("_i") + 1).cast("int").alias("k"), "value")
    ranked = global_rank(vals, [F.col("_v")], "_rank", partition_cols=[group])
    counts = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    prob_df = spark.createDataFrame([(i + 1, float(p)) for i, p in enumerate(probs)], "k int, p double")
    # Every group needs every requested probability: a fixed, small list, broadcast.
    pos = counts.join(F.broadcast(prob_df), how="inner")
    pos = pos.withColumn("_h", (F.col("_n") - 1) * F.col("p")).withColumn("_lo", F.floor("_h").cast("long") + 1)
    pos = pos.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n"))).withColumn("_frac", F.col("_h") - F.floor("_h"))
    need = pos.select(group, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank")).distinct()
    picked = ranked.join(need, [group, "_rank"], "inner").select(group, "_rank", "_v")
    lo = picked.withColumnsRenamed({"_rank": "_lo", "_v": "_xlo"})
    hi = picked.withColumnsRenamed({"_rank": "_hi", "_v": "_xhi"})
    out = pos.join(lo, [group, "_lo"]).join(hi, [group, "_hi"])
    return out.select(group, "k", (F.col("_xlo") + F.col("_frac") * (F.col("_xhi") - F.col("_xlo"))).alias("value"))
