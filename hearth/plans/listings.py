"""House listing jobs: typing, parsing, flags, enrichment and price summaries.

Every job starts from the distinct rows of the raw listing table (exact repeats of a
scrape collapse) and reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import comma_part, digits_to_double
from hearth.operators import listings as L
from hearth.operators.joins import nearest_site
from hearth.operators.terms import screen_terms
from hearth.sources.tables import load

KEYS = ["mls_num", "date_scraped", "city"]
REFERENCE_DATE = "2020-01-25"


def listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw listing rows (all 34 columns)."""
    return load(spark, base_dir, "listings_raw").distinct()


def basement_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listing_rows(spark, base_dir)
    value = F.lower(F.regexp_replace(F.col("basement_details"), r"^\s+|\s+$", ""))
    return df.select(value.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n")
    )


def area_stats_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.area_stats_typed(load(spark, base_dir, "area_stats").distinct())


def area_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings left-joined to distinct neighbourhood statistics; conflicting rows fan out."""
    left = load(spark, base_dir, "listings_raw", ["mls_num", "address", "sold_price", "date_scraped"]).distinct()
    right = load(spark, base_dir, "area_stats").distinct()
    return left.join(right, "mls_num", "left")


def district_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listing_rows(spark, base_dir)
    geo = load(spark, base_dir, "geocodes", ["mls_num", "display_address"])
    df = df.join(geo, "mls_num", "left").select(*KEYS, L.district_of().alias("district"), L.price().alias("price"))
    means = df.filter(F.col("district").isNotNull()).groupBy("district").agg(F.avg("price").alias("_mean"))
    out = df.join(means, "district", "left")
    return out.select(*KEYS, "district", "price", (F.col("price") - F.col("_mean")).alias("gap"))


def district_price_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form interaction of price with every district level: price in its own
    district, 0 in the others, null everywhere when the price is null.

    The number of rows is that of listings times districts; `sparse_features` in
    listing_reports keeps each listing's own district alone.
    """
    df = listing_rows(spark, base_dir)
    geo = load(spark, base_dir, "geocodes", ["mls_num", "display_address"])
    df = df.join(geo, "mls_num", "left").select(*KEYS, L.district_of().alias("district"), L.price().alias("price"))
    levels = df.agg(F.array_sort(F.collect_set("district")).alias("levels"))
    out = df.join(F.broadcast(levels)).select(*KEYS, "district", "price", F.explode("levels").alias("level"))
    value = F.when(F.col("price").isNull(), None).when(F.col("district") == F.col("level"), F.col("price")).otherwise(F.lit(0.0))
    return out.select(*KEYS, "level", value.alias("value"))


def typed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    df = L.typed_fields(listing_rows(spark, base_dir))
    return df.select(
        *KEYS,
        F.col("beds_n").alias("beds"), "beds_other", "beds_total",
        F.col("baths_n").alias("baths"), F.col("parking_n").alias("parking"),
        F.col("garage_spaces_n").alias("garage_spaces"), "sqft_band", "age_years",
        F.col("sqft_calc_n").alias("sqft_calc"), F.col("n_rooms_n").alias("n_rooms"),
    )


def lot_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = L.lot_dimensions(listing_rows(spark, base_dir))
    return df.select(*KEYS, "lot_front", "lot_depth", "lot_area", "unit")


def null_outliers(df: DataFrame, k: float = 3.0) -> DataFrame:
    """Add taxes_value and sqft_calc_clean: implausible taxes (<= 100 or >= 100,000) and room-area
    totals above mean + k * mean absolute deviation are null; rows stay."""
    taxes = digits_to_double("taxes")
    area = F.nullif(F.col("sqft_calc"), F.lit(0)).cast("double")
    df = df.withColumn("taxes_value", F.when((taxes > 100) & (taxes < 100000), taxes))
    m = df.agg(F.avg(area)).first()[0]
    if m is None:
        return df.withColumn("sqft_calc_clean", area)
    a = df.agg(F.avg(F.abs(area - F.lit(m)))).first()[0]
    return df.withColumn("sqft_calc_clean", F.when(area <= F.lit(m + k * a), area))


def outlier_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listing_rows(spark, base_dir).select(*KEYS, "taxes", "sqft_calc")
    return null_outliers(df).select(*KEYS, "taxes_value", "sqft_calc_clean")


def with_sale_date(df: DataFrame, stats: DataFrame, lag_days: int = 91) -> DataFrame:
    """Add sold_date, the earliest that the neighbourhood statistics of the listing state, or
    else `lag_days` before the scrape, and imputed, 1 in the second case."""
    sold = stats.select("mls_num", L.parse_sold_date("sold_date").alias("_sold")).groupBy("mls_num").agg(
        F.min("_sold").alias("_sold")
    )
    scraped = F.try_to_date(F.col("date_scraped"), "yyyy-MM-dd")
    return df.join(sold, "mls_num", "left").withColumns({
        "sold_date": F.coalesce(F.col("_sold"), F.date_sub(scraped, lag_days)),
        "imputed": F.col("_sold").isNull().cast("int"),
    }).drop("_sold")


def sale_timing(spark: SparkSession, base_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    stats = load(spark, base_dir, "area_stats", ["mls_num", "sold_date"])
    df = with_sale_date(listing_rows(spark, base_dir).select(*KEYS), stats)
    days = F.datediff("sold_date", F.to_date(F.lit(reference_date))).cast("int")
    return df.select(*KEYS, "sold_date", "imputed", days.alias("days_since"))


def keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = L.keyword_flags(listing_rows(spark, base_dir))
    return df.select(*KEYS, *[name for name, _, _ in L.KEYWORD_FLAGS])


def context_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.context_flags(listing_rows(spark, base_dir)).select(*KEYS, "pool", "lot_value", "rental")


def text_area(spark: SparkSession, base_dir: str) -> DataFrame:
    df = L.typed_fields(L.text_area(listing_rows(spark, base_dir)))
    return df.select(*KEYS, "text_sqft", "sqft_band", F.coalesce("text_sqft", "sqft_band").alias("sqft_merged"))


def count_floors(df: DataFrame) -> DataFrame:
    """Add n_floors, distinct floors with rooms (a missing list takes the median, zeros
    included; a half level adds 0.25), other_rooms, and adjusted_rooms, a room count
    adjusted for beds, baths and basement. Needs the typed fields."""
    df = df.withColumns({
        "_floors": L.floor_names_count("room_floors"),
        "other_rooms": (F.col("n_rooms_n") - L.bed_bath_count("room_names")).cast("int"),
        "_bsmt": L.basement_rooms("basement_details"),
    })
    stats = df.agg(
        F.median(F.coalesce(F.col("_floors"), F.lit(0)).cast("double")).alias("floors_median"),
        F.median(F.col("other_rooms").cast("double")).alias("other_median"),
    ).first()
    half = F.when(F.lower(F.col("room_floors")).contains("in betwn"), 0.25).otherwise(0.0)
    n_floors = F.coalesce(F.col("_floors").cast("double"), F.lit(stats["floors_median"])) + half
    adjusted = (
        F.coalesce(F.col("other_rooms").cast("double"), F.lit(stats["other_median"]))
        + F.col("beds_total") + F.col("baths_n") + F.col("_bsmt")
    )
    return df.withColumns({"n_floors": n_floors, "adjusted_rooms": adjusted.cast("double")}).drop("_floors", "_bsmt")


def floor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = count_floors(L.typed_fields(listing_rows(spark, base_dir)))
    return df.select(*KEYS, "n_floors", "other_rooms", "adjusted_rooms")


def room_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.room_rollup(load(spark, base_dir, "listing_rooms"))


def district_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """District per geocoded listing: neighbourhood or area names that already occur as
    districts take over, then a placeholder (no em dash) becomes the commonest real
    district of its neighbourhood; rows still unresolved are dropped."""
    geo = load(spark, base_dir, "geocodes", ["mls_num", "display_address"]).filter(F.col("display_address").isNotNull())
    df = geo.select(
        "mls_num",
        comma_part("display_address", 3).alias("neighbourhood"),
        comma_part("display_address", 4).alias("district"),
        comma_part("display_address", 5).alias("area"),
    )
    known = df.select(F.col("district").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    step1 = df.join(known, df["neighbourhood"] == known["_known"], "left").withColumn(
        "district", F.when(F.col("_known").isNotNull(), F.col("neighbourhood")).otherwise(F.col("district"))
    ).drop("_known")
    known2 = step1.select(F.col("district").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    step2 = step1.join(known2, step1["area"] == known2["_known"], "left").withColumn(
        "district", F.when(F.col("_known").isNotNull(), F.col("area")).otherwise(F.col("district"))
    ).drop("_known")
    real = F.col("district").contains("—")
    counts = step2.filter(real & F.col("neighbourhood").isNotNull()).groupBy("neighbourhood", "district").agg(
        F.count(F.lit(1)).alias("_n")
    )
    mode = counts.groupBy("neighbourhood").agg(
        F.min_by("district", F.struct(-F.col("_n"), F.col("district"))).alias("_mode")
    )
    out = step2.join(mode, "neighbourhood", "left").withColumn(
        "district", F.when(real, F.col("district")).otherwise(F.col("_mode"))
    )
    return out.filter(F.col("district").isNotNull() & F.col("district").contains("—")).select(
        "mls_num", "neighbourhood", "area", "district"
    )


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    geo = load(spark, base_dir, "geocodes")
    stations = load(spark, base_dir, "stations")
    out = nearest_site(geo, stations)
    name = F.translate(F.substring_index(F.col("_s_name"), ",", 1), "()", "")
    return out.select(
        "mls_num",
        F.col("_sid").alias("station_id"),
        name.alias("station_name"),
        F.bround(F.col("_km"), 2).alias("distance_km"),
        F.when(F.col("_sid").isNotNull(), comma_part("display_address", 3)).alias("neighbourhood"),
        F.when(F.col("_sid").isNotNull(), comma_part("display_address", 4)).alias("district"),
        F.when(F.col("_sid").isNotNull(), comma_part("display_address", 5)).alias("area"),
        "latitude",
        "longitude",
    )


def price_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listing_rows(spark, base_dir).select("type", L.price().alias("price"))
    df = df.filter(F.col("price").isNotNull() & F.col("type").isNotNull())
    from hearth.operators.grouped import group_quantiles_exact

    quart = group_quantiles_exact(df, "type", "price", [0.25, 0.5, 0.75])
    wide = quart.groupBy("type").pivot("k", [1, 2, 3]).agg(F.first("value"))
    counts = df.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    q = counts.join(wide, "type").select("type", "n", F.col("1").alias("q1"), F.col("2").alias("median"), F.col("3").alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = df.join(q.select("type", "_lo", "_hi"), "type")
    inside = (F.col("price") >= F.col("_lo")) & (F.col("price") <= F.col("_hi"))
    whiskers = joined.groupBy("type").agg(
        F.min(F.when(inside, F.col("price"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("price"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return q.join(whiskers, "type").select(
        "type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint")
    )


def price_linear_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listing_rows(spark, base_dir).select("city", L.price().alias("price"), "sqft_calc", "n_rooms")
    long = df.select(
        "city", "price",
        F.explode(F.array(
            F.struct(F.lit("sqft_calc").alias("predictor"), F.nullif("sqft_calc", F.lit(0)).cast("double").alias("x")),
            F.struct(F.lit("n_rooms").alias("predictor"), F.nullif("n_rooms", F.lit(0)).cast("double").alias("x")),
        )).alias("p"),
    ).select("city", "price", "p.predictor", "p.x")
    y, x = F.col("price"), F.col("x")
    agg = long.groupBy("city", "predictor").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return agg.select(
        "city", "predictor", "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


# Words never screened as description terms.
SCREEN_STOPWORDS = ["and", "or", "of", "to"]
CONTEXT_KEYS = ["pool", "theatre", "rented"]


def description_tokens(col: str = "description"):
    from hearth.functions.text import FILTER_CLASS_WITH_DIGITS, tokens

    return tokens(F.col(col), FILTER_CLASS_WITH_DIGITS)


def term_screen(spark: SparkSession, base_dir: str, min_count: int = 50, cutoff: float = 1e-8) -> DataFrame:
    """Description words whose presence shifts the mean sale price."""
    rows = listing_rows(spark, base_dir).select(L.price().alias("price"), description_tokens().alias("toks"))
    return screen_terms(rows, "price", "toks", min_count, cutoff, SCREEN_STOPWORDS)


def term_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-word 0/1 flag of every screened term on every distinct listing row.

    The number of rows is that of listings times terms; `sparse_features` in listing_reports
    keeps the ones alone.
    """
    # one array of all terms, met by every row without a shuffle of the listings
    terms = term_screen(spark, base_dir).agg(F.array_sort(F.collect_set("term")).alias("terms"))
    rows = listing_rows(spark, base_dir).select(*KEYS, description_tokens().alias("toks"))
    out = rows.join(F.broadcast(terms)).select(*KEYS, "toks", F.explode("terms").alias("term"))
    return out.select(*KEYS, "term", F.coalesce(F.array_contains("toks", F.col("term")), F.lit(False)).cast("int").alias("flag"))


def price_box_cox(spark: SparkSession, base_dir: str) -> DataFrame:
    from hearth.ml.power import box_cox, fit_lambda, inverse_box_cox

    prices = listing_rows(spark, base_dir).select(L.price().alias("price")).filter(F.col("price") > 0)
    lam, n = fit_lambda(prices, "price", "box-cox")
    y = box_cox(F.col("price"), lam)
    err = prices.agg(F.max(F.abs(F.col("price") - inverse_box_cox(y, lam)))).first()[0]
    return spark.createDataFrame([(lam, n, err)], "lambda double, n bigint, max_inverse_error double")


def _descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "listings_raw", ["mls_num", "description"]).filter(
        F.col("description").isNotNull()
    ).distinct()


def keyword_context(spark: SparkSession, base_dir: str) -> DataFrame:
    from hearth.functions.text import keyword_context as ctx

    df = _descriptions(spark, base_dir)
    return df.select("mls_num", ctx(F.col("description"), CONTEXT_KEYS, 50, 25, "...").alias("context"))


def keyword_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    from hearth.functions.text import keyword_sentences as sent

    df = _descriptions(spark, base_dir)
    return df.select("mls_num", sent(F.col("description"), CONTEXT_KEYS, 1, "|~*~|").alias("sentences"))


def ingest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Raw listings read with their declared schema, exact repeats dropped, written as
    the listing table (replacing earlier output) and read back."""
    from hearth.session import stable_path
    from hearth.sources.store import read_current, replace_table

    root = table_root or stable_path(spark, "listings")
    replace_table(listing_rows(spark, base_dir), root)
    return read_current(spark, root)


def latest_per_listing(df: DataFrame) -> DataFrame:
    """One row per listing number: latest scrape date, then greatest city, then url."""
    from hearth.sources.tables import LISTINGS_RAW

    cols = [f.name for f in LISTINGS_RAW.fields]
    # Rows equal in date, city and url may still differ: the remaining columns, in
    # schema order, break such ties so every rerun keeps the same row.
    order = F.struct(F.try_to_date(F.col("date_scraped"), "yyyy-MM-dd").alias("d"), F.col("city"), F.col("url"),
                     *[F.col(c) for c in cols])
    best = df.groupBy("mls_num").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("_r.*")


def split_scrape(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest row per listing number of a scrape, and the rows whose scrape date is not a valid date."""
    valid = F.try_to_date(F.col("date_scraped"), "yyyy-MM-dd").isNotNull()
    return latest_per_listing(batch.filter(valid)), batch.filter(~valid)


def merge_latest_job(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the raw listing table, as one batch, into the stored listings and return the current ones.

    A batch appends its own latest rows and leaves older files alone; reading keeps the latest row
    per listing number. So batches may arrive in any order or split, and one that runs again
    changes nothing. Rejected rows go to a table of their batch, which a repeated run replaces.
    """
    import hashlib

    from hearth.session import stable_path
    from hearth.sources.store import replace_table
    from hearth.sources.tables import LISTINGS_RAW

    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
    root = table_root or stable_path(spark, f"listings_latest-{tag}")
    rows, rejects = split_scrape(load(spark, base_dir, "listings_raw"))
    replace_table(rejects, f"{root}_rejects/{tag}")
    rows.write.mode("append").parquet(f"{root}/scrapes")
    return latest_per_listing(spark.read.schema(LISTINGS_RAW).parquet(f"{root}/scrapes"))
