"""Typed fields, parsed text and flags for scraped house listings.

All expressions are built-in column functions; per-listing statistics that need the
whole table (medians, means, deviations) are single aggregates whose scalar result
is inlined as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.columns import comma_part, digits_to_double, flag, lookup, to_double, to_int_via_double

# Size band text to a representative square footage (en dash between the bounds).
SQFT_BANDS = {
    "700–1100 sq. ft.": 900.0,
    "1100–1500 sq. ft.": 1300.0,
    "1500–2000 sq. ft.": 1750.0,
    "2000–2500 sq. ft.": 2250.0,
    "2500–3000 sq. ft.": 2750.0,
    "3000–3500 sq. ft.": 3250.0,
    "3500–5000 sq. ft.": 4250.0,
}

# Age band text to a representative age in years.
AGE_BANDS = {
    "New years": 1.0,
    "0-5 years": 2.5,
    "6-15 years": 10.5,
    "16-30 years": 23.0,
    "31-50 years": 40.5,
    "51-99 years": 75.0,
    "100+ years": 100.0,
}

# Substring flags on lower-cased text: (output column, source column, Java regex).
KEYWORD_FLAGS = [
    ("bsmt_none", "basement_details", "none"),
    ("bsmt_part_fin", "basement_details", "part fin"),
    ("bsmt_fin", "basement_details", "(?<!part )(?<!un)fin"),
    ("bsmt_unfin", "basement_details", "unfin"),
    ("bsmt_walkout", "basement_details", "w/o"),
    ("bsmt_apartment", "basement_details", "apartment"),
    ("bsmt_separate", "basement_details", "sep entrance"),
    ("ext_brick", "exterior_type", "brick"),
    ("ext_stone", "exterior_type", "stone"),
    ("ext_vinyl", "exterior_type", "vinyl"),
    ("ext_stucco", "exterior_type", "stucco"),
    ("room_rec", "room_names", "rec"),
    ("room_den", "room_names", "den"),
    ("room_media", "room_names", "media/ent"),
    ("room_games", "room_names", "games"),
]

# Amenity flags, also by substring: (feature, source column, text).
AMENITY_FLAGS = [
    ("room_exercise", "room_names", "exercise"),
    ("room_mud", "room_names", "mudroom"),
    ("room_breakfast", "room_names", "breakfast"),
    ("basement_full", "basement_details", "full"),
    ("basement_crawl", "basement_details", "crawl space"),
    ("basement_wu", "basement_details", "walk-up"),
    ("exterior_alum", "exterior_type", "alum"),
    ("exterior_wood", "exterior_type", "wood"),
    ("exterior_metal", "exterior_type", "metal"),
]

# Context flags on lower-cased descriptions (Java regex with look-around guards).
POOL = "pool(?! table|-size| size|s)"
NEARBY = "(close|walk|steps|near|drive|mins|minute|seconds)[^.!]+"
POOL_VETO = NEARBY + "pool"
LOT_VALUE = "(builder|blder)(?!'s)|buildable|build your|sold as is"
RENTAL = (
    "rented|(?<!ac-)(?<!a/c-)(?<!ac )(?<!a/c )(?<!a\\.c )(?<!a-c )(?<!opport)(?<!comm)(?<!wall)"
    "(?<!wall )(?<!end-)(?<!inside-)(?<!end )(?<!inside )unit(?!ed)"
)

# Floor areas written in text: a whole number, ' sq', 'uare'?, '.'?, ' '?, 'f', 'oo'/'ee'?, 't', '.'?;
# not directly after 'lot ' and not directly before ' lot'.
TEXT_AREA = (
    "(?<![0-9,])(?<![0-9]\\.)(?<!lot )([0-9,]+) sq(?:uare)?\\.? ?f(?:oo|ee)?t(?:\\.(?! lot)|(?!\\.)(?! lot))"
)

ROOM_DIMENSIONS = "^\\s*([0-9]*\\.?[0-9]+)\\s*[x×]\\s*([0-9]*\\.?[0-9]+)"


def price(col: str = "sold_price") -> Column:
    return digits_to_double(col)


def district_of(address: str = "display_address") -> Column:
    return comma_part(address, 4)


def typed_fields(df: DataFrame) -> DataFrame:
    """beds 'A+B' split and summed, counts as ints ('no' parking is 0), garage spaces via a
    number (null is 0), size and age bands to values, zero counts to null."""
    beds_txt = F.col("beds")
    has_plus = beds_txt.contains("+")
    beds = F.when(has_plus, F.substring_index(beds_txt, "+", 1)).otherwise(beds_txt)
    beds = F.trim(beds).try_cast("int")
    other = F.when(beds_txt.isNull(), None).when(
        has_plus, F.trim(F.expr("substr(beds, instr(beds, '+') + 1)")).try_cast("int")
    ).otherwise(F.lit(0))
    parking = F.when(F.trim(F.col("parking")) == "no", F.lit(0)).otherwise(F.trim(F.col("parking")).try_cast("int"))
    return df.withColumns({
        "beds_n": beds,
        "beds_other": other.cast("int"),
        "beds_total": (beds + other).cast("int"),
        "baths_n": F.trim(F.col("baths")).try_cast("int"),
        "parking_n": parking.cast("int"),
        "garage_spaces_n": F.when(F.col("garage_spaces").isNull(), F.lit(0)).otherwise(to_int_via_double("garage_spaces")),
        "sqft_band": lookup("sqft_range", SQFT_BANDS),
        "age_years": lookup("age", AGE_BANDS),
        "sqft_calc_n": F.nullif(F.col("sqft_calc"), F.lit(0)),
        "n_rooms_n": F.nullif(F.col("n_rooms"), F.lit(0)),
    })


def lot_dimensions(df: DataFrame) -> DataFrame:
    """Frontage, depth and area from 'A x B unit'; '0' parts and zero areas are null; no conversion."""
    text = F.coalesce(F.col("lot_size"), F.lit("0 x 0"))
    unit = F.when(text.contains("metres"), "metres").when(text.contains("acres"), "acres").otherwise("feet")
    bare = F.replace(text, unit)
    pos = F.instr(bare, "x")
    front_txt = F.trim(F.when(pos > 0, F.expr("substr(_bare, 1, instr(_bare, 'x') - 1)")).otherwise(F.col("_bare")))
    depth_txt = F.trim(F.when(pos > 0, F.expr("substr(_bare, instr(_bare, 'x') + 1)")))

    def part(t: Column) -> Column:
        return F.when(t != "0", t.try_cast("double"))

    out = df.withColumn("_bare", bare).withColumns({"lot_front": part(front_txt), "lot_depth": part(depth_txt), "unit": unit})
    area = F.col("lot_front") * F.col("lot_depth")
    return out.withColumn("lot_area", F.when(area != 0, area)).drop("_bare")


def keyword_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        name: flag(F.lower(F.col(src)).rlike(pattern)) for name, src, pattern in KEYWORD_FLAGS
    })


def context_flags(df: DataFrame, col: str = "description") -> DataFrame:
    text = F.lower(F.col(col))
    return df.withColumns({
        "pool": flag(text.rlike(POOL) & ~text.rlike(POOL_VETO)),
        "lot_value": flag(text.rlike(LOT_VALUE)),
        "rental": flag(text.rlike(RENTAL)),
    })


def amenities(description: str = "description") -> dict[str, Column]:
    """0/1 flags of amenities by feature name; a theatre counts unless it's said to be nearby."""
    text = F.lower(F.col(description))
    found = {name: flag(F.lower(F.col(src)).contains(word)) for name, src, word in AMENITY_FLAGS}
    return found | {"room_theatre": flag(text.contains("theatre") & ~text.rlike(NEARBY + "theatre"))}


def text_area(df: DataFrame, col: str = "description") -> DataFrame:
    """Sum of floor areas written in the text; null when none is found."""
    runs = F.regexp_extract_all(F.lower(F.col(col)), F.lit(TEXT_AREA), 1)
    runs = F.filter(runs, lambda r: r.rlike("[0-9]"))
    values = F.transform(runs, lambda r: F.replace(r, F.lit(",")).try_cast("double"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    return df.withColumn("text_sqft", F.when(F.size(runs) > 0, total))


def floor_names_count(col: str = "room_floors") -> Column:
    """Distinct floors named in the room list, basements dropped, synonyms merged;
    a list of basements only counts 1. Null stays null."""
    t = F.lower(F.col(col))
    t = F.replace(t, F.lit(","))
    t = F.replace(t, F.lit("sub-bsmt"))
    t = F.replace(t, F.lit("bsmt"))
    t = F.replace(t, F.lit("in betwn"))
    t = F.replace(t, F.lit("ground"), F.lit("main"))
    t = F.replace(t, F.lit("lower"), F.lit("main"))
    t = F.replace(t, F.lit("upper"), F.lit("2nd"))
    names = F.array_distinct(F.filter(F.split(t, " "), lambda s: s != ""))
    return F.when(F.col(col).isNotNull(), F.greatest(F.size(names), F.lit(1)))


def basement_rooms(col: str = "basement_details") -> Column:
    b = F.lower(F.col(col))
    return flag(~b.contains("none")) + flag(b.contains("and"))


def bed_bath_count(col: str = "room_names") -> Column:
    return F.regexp_count(F.lower(F.col(col)), F.lit("bedroom|master|bathroom"))


def room_area(col: str = "dimensions") -> Column:
    a = F.regexp_extract(F.col(col), ROOM_DIMENSIONS, 1)
    b = F.regexp_extract(F.col(col), ROOM_DIMENSIONS, 2)
    return F.when(F.col(col).rlike(ROOM_DIMENSIONS), a.cast("double") * b.cast("double")).otherwise(F.lit(0.0))


def room_rollup(rooms: DataFrame) -> DataFrame:
    """Per listing: rounded total measured area, room count, and names and floors joined
    in page order. Area and count combine map-side; only the short name lists are
    gathered per listing."""
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("pos"), F.col("name"), F.col("floor"), F.col("dimensions")
    )))
    out = rooms.groupBy("mls_num").agg(
        F.bround(F.sum(room_area("dimensions")), 0).cast("bigint").alias("total_area"),
        F.count(F.lit(1)).alias("n_rooms"),
        ordered.alias("_rooms"),
    )
    return out.select(
        "mls_num", "total_area", "n_rooms",
        F.array_join(F.transform("_rooms", lambda r: r["name"]), ", ").alias("names"),
        F.array_join(F.transform("_rooms", lambda r: F.coalesce(r["floor"], F.lit(""))), ", ").alias("floors"),
    )


def parse_sold_date(col: str = "sold_date") -> Column:
    cleaned = F.trim(F.replace(F.col(col), F.lit("SOLD"), F.lit("")))
    return F.try_to_date(cleaned, "MMM dd, yyyy")


def area_stats_typed(df: DataFrame) -> DataFrame:
    pair = F.split(F.col("owner_renter_divide"), "/")

    def pct(i: int) -> Column:
        return F.when(F.size(pair) == 2, F.trim(F.replace(F.get(pair, i), F.lit("%"))).try_cast("double") / 100.0)

    return df.select(
        "mls_num",
        parse_sold_date("sold_date").alias("sold_date"),
        to_double("median_age").alias("median_age"),
        digits_to_double("median_income").alias("median_income"),
        digits_to_double("pop_density").alias("pop_density"),
        digits_to_double("total_owners").alias("total_owners"),
        digits_to_double("total_renters").alias("total_renters"),
        digits_to_double("total_pop").alias("total_pop"),
        to_double("hh_size").alias("hh_size"),
        pct(0).alias("owner_pct"),
        pct(1).alias("renter_pct"),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371.0088) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
