"""Passenger manifest jobs: profiles, parsed features, group features and summaries.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; nothing is collected except fixed-size statistics (quantile edges, a
5x5 covariance matrix).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import recode
from hearth.operators import passengers as P
from hearth.operators.clean import cut
from hearth.operators.grouped import exact_quantiles, hash_split, quantile_bins, stratified_folds
from hearth.operators.stats import correlation_table, missingness_tests, rate_with_interval
from hearth.sources.tables import SCHEMAS, load

PASSENGER_COLUMNS = [f.name for f in SCHEMAS["passengers"].fields]


def passengers(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base_dir, "passengers", columns)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per passenger column, one aggregation pass, 12 rows."""
    df = passengers(spark, base_dir)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in PASSENGER_COLUMNS])
    return wide.unpivot([], PASSENGER_COLUMNS, "column", "nulls").withColumn("nulls", F.col("nulls").cast("bigint"))


def class_port_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled counts for every (class, port) pair of levels seen among complete rows."""
    df = passengers(spark, base_dir, ["pclass", "embarked"]).dropna(subset=["pclass", "embarked"])
    wide = df.groupBy("pclass").pivot("embarked").count()
    ports = [c for c in wide.columns if c != "pclass"]
    long = wide.unpivot(["pclass"], ports, "embarked", "n")
    return long.select("pclass", "embarked", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def survival_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["pclass", "sex", "survived"]).filter(F.col("survived").isNotNull())
    return rate_with_interval(df, "survived", ["pclass", "sex"])


def shared_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders of tickets shared by two or more passengers."""
    df = passengers(spark, base_dir, ["passenger_id", "ticket", "pclass", "fare"])
    counts = df.groupBy("ticket").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") >= 2)
    return df.join(counts, "ticket").select("ticket", "holders", "passenger_id", "pclass", "fare")


def ticket_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "ticket", "fare", "parch"])
    return P.ticket_groups(df).select("passenger_id", "ticket", "group_size", "fare_share", "with_children")


def ticket_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "ticket"])
    return P.parse_ticket(df).select("passenger_id", "prefix", "number", "digits", "first_digit")


def cabin_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "cabin"])
    return P.parse_cabin(df).select("passenger_id", "deck", "deck_code", "cabin_number", "ship_area")


def title_age(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "name", "age"])
    return P.title_age(df).select("passenger_id", "title", "adjusted_age", "maiden_name")


def fare_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "fare"])
    return quantile_bins(df, "fare", 5, "fare_bin").select("passenger_id", "fare", "fare_bin")


def class_fare_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "survived", "pclass", "fare"])
    return P.class_fare_gap(df).select("passenger_id", "split", "fare_class_diff")


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
    return correlation_table(passengers(spark, base_dir, cols), cols)


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir, ["survived", "age", "fare", "cabin", "embarked"])
    return missingness_tests(df.filter(F.col("survived").isNotNull()), ["age", "fare", "cabin", "embarked"], "survived")


def ticket_prefix_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival by ticket family: raw prefixes merged by an exact recode."""
    df = passengers(spark, base_dir, ["ticket", "survived"])
    family = recode(F.coalesce(P.ticket_prefix("ticket"), F.lit("NONE")), P.TICKET_FAMILIES)
    return (
        df.filter(F.col("survived").isNotNull())
        .withColumn("family", family)
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("survived").cast("double")).alias("rate"))
    )


def holdout_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.25, seed: int = 3) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id"])
    return hash_split(df, "passenger_id", test_fraction, seed).select("passenger_id", "split")


def folds(spark: SparkSession, base_dir: str, k: int = 5, repeats: int = 10, seed: int = 7) -> DataFrame:
    df = passengers(spark, base_dir, ["passenger_id", "survived"]).filter(F.col("survived").isNotNull())
    out = stratified_folds(df, "passenger_id", "survived", k=k, repeats=repeats, seed=seed)
    return out.select("passenger_id", F.col("repeat").cast("int"), "fold")


def pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal components after exact median imputation and centring, without scaling.

    The 5x5 population covariance matrix is one aggregation; only it reaches the
    driver, where it is eigen-decomposed.
    """
    cols = ["pclass", "age", "sibsp", "parch", "fare"]
    df = passengers(spark, base_dir, cols)
    medians = {c: exact_quantiles(df, c, [0.5])[0] for c in cols}
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cov_row = filled.agg(*[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        cov[i, j] = cov[j, i] = cov_row[f"{a}__{b}"] or 0.0
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    total = float(values.sum())
    rows = [(k + 1, float(v), float(v) / total if total else None) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


def fare_density(spark: SparkSession, base_dir: str, points: int = 1000, reach: float = 39.0) -> DataFrame:
    """Gaussian KDE of log fare per class on a fixed grid.

    Fares are first counted per distinct (class, log fare), then each distinct value
    contributes only to the grid points within `reach` bandwidths of it (beyond 39
    bandwidths the kernel is exactly 0 in double precision), so work grows with the data,
    not with data times grid.
    """
    df = passengers(spark, base_dir, ["pclass", "fare"]).filter(F.col("fare") > 0)
    df = df.select("pclass", F.log(F.col("fare")).alias("x"))
    stats = df.groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumns({
        "h": F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)),
        "g0": F.col("lo") - F.lit(0.5) * (F.col("hi") - F.col("lo")),
        "g1": F.col("hi") + F.lit(0.5) * (F.col("hi") - F.col("lo")),
    }).withColumn("step", (F.col("g1") - F.col("g0")) / F.lit(points - 1))
    # One row per class: tiny, broadcast.
    distinct_x = df.groupBy("pclass", "x").agg(F.count(F.lit(1)).alias("w"))
    joined = distinct_x.join(F.broadcast(stats), "pclass")
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - F.lit(reach) * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + F.lit(reach) * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    spread = joined.filter(first <= last).withColumn("point", F.explode(F.sequence(first, last)))
    grid_x = F.when(F.col("point") == points - 1, F.col("g1")).otherwise(F.col("g0") + F.col("point") * F.col("step"))
    z = (grid_x - F.col("x")) / F.col("h")
    contrib = spread.withColumn("gx", grid_x).withColumn(
        "k", F.col("w") * F.exp(F.lit(-0.5) * z * z) / F.lit(float(np.sqrt(2 * np.pi)))
    )
    sums = contrib.groupBy("pclass", "point").agg(F.sum("k").alias("ksum"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    grid = grid.withColumn("x", grid_x)
    out = grid.join(sums, ["pclass", "point"], "left")
    return out.select(
        "pclass",
        F.col("point").cast("int"),
        "x",
        (F.coalesce(F.col("ksum"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"),
    )


def fare_age_power_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson exponent for fare and age, with the mean and
    population standard deviation of the transformed values."""
    from hearth.ml.power import fit_lambdas, transform_stats

    df = passengers(spark, base_dir, ["fare", "age"])
    fitted = fit_lambdas(df, ["fare", "age"], "yeo-johnson")
    rows = []
    for c in ["fare", "age"]:
        lam, n = fitted[c]
        m, s = transform_stats(df, c, lam, "yeo-johnson") if n else (None, None)
        rows.append((c, lam if n else None, n, m, s))
    return spark.createDataFrame(rows, "column string, lambda double, n bigint, mean_y double, std_y double")


def survival_by_title_and_fare_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate with a 95% interval by title and quintile of the per-holder fare
    (a shared ticket's first fare split over its holders)."""
    df = passengers(spark, base_dir, ["passenger_id", "survived", "name", "age", "ticket", "fare", "parch"])
    df = P.title_age(P.ticket_groups(df))
    df = quantile_bins(df, "fare_share", 5, "fare_bin")
    labelled = df.filter(F.col("survived").isNotNull() & F.col("fare_bin").isNotNull())
    return rate_with_interval(labelled, "survived", ["title", "fare_bin"])


def factor_profile(spark: SparkSession, base_dir: str, age_width: int = 20) -> DataFrame:
    """Passengers, survival rate and mean fare for every level of every candidate factor.

    Ages fall into bins that are closed above; those past the last full bin have none.
    """
    df = passengers(spark, base_dir).filter(F.col("survived").isNotNull())
    df = cut(P.parse_cabin(P.parse_ticket(df)), "age", age_width, "age_bin")
    high = F.col("age_bin") * age_width
    factors = {
        "pclass": F.col("pclass"), "sex": F.col("sex"), "embarked": F.col("embarked"), "deck": F.col("deck"),
        "has_cabin": F.col("cabin").isNotNull().cast("int"),
        "maiden_name": F.col("name").contains("(").cast("int"),
        "ticket_len": F.col("digits"), "ticket_first": F.col("first_digit"),
        "free_fare": (F.col("fare") == 0).cast("int"),
        "age_group": F.concat(F.lit("("), high - age_width, F.lit(", "), high, F.lit("]")),
    }
    levels = F.array(*[F.struct(F.lit(k).alias("factor"), v.cast("string").alias("level")) for k, v in factors.items()])
    long = df.select("survived", "fare", F.explode(levels).alias("f")).select("survived", "fare", "f.*")
    return long.filter(F.col("level").isNotNull()).groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("survived").cast("double")).alias("rate"), F.avg("fare").alias("mean_fare")
    )
