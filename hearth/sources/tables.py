"""Declared schemas of the raw input tables and a loader that reads them.

Every input is read with its declared schema, so a drifting file fails loudly
instead of silently changing types. Stored timestamps carry no zone; they are UTC
and are exposed as session (UTC) timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS_NTZ, DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING_TEXT_COLUMNS = [
    "mls_num", "address", "list_price", "sold_price", "beds", "baths", "parking", "description",
    "type", "levels", "sqft_range", "taxes", "laundry_level", "central_vac", "fireplace",
    "acreage", "lot_size", "exterior_type", "garage", "age", "basement_details", "driveway",
    "garage_spaces", "heat_type", "ac_type", "heating_fuel", "extras",
]

LISTINGS_RAW = _schema(
    *[(c, S) for c in LISTING_TEXT_COLUMNS],
    ("sqft_calc", I), ("n_rooms", I), ("room_floors", S), ("room_names", S),
    ("city", S), ("date_scraped", S), ("url", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "posts": _schema(
        ("post_id", S), ("forum", S), ("feed", S), ("created_utc", D), ("fetched_at", TS_NTZ),
        ("title", S), ("selftext", S), ("link_flair_text", S),
    ),
    "listings_raw": LISTINGS_RAW,
    "listing_rooms": _schema(("mls_num", S), ("pos", I), ("name", S), ("floor", S), ("dimensions", S)),
    "area_stats": _schema(
        ("mls_num", S), ("sold_date", S), ("median_age", S), ("median_income", S),
        ("owner_renter_divide", S), ("pop_density", S), ("total_owners", S), ("hh_size", S),
        ("college_educated", S), ("total_renters", S), ("total_pop", S),
    ),
    "geocodes": _schema(
        ("mls_num", S), ("query_address", S), ("display_address", S), ("latitude", D), ("longitude", D),
    ),
    "stations": _schema(("station_id", I), ("name", S), ("latitude", D), ("longitude", D)),
    "passengers": _schema(
        ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S), ("age", D),
        ("sibsp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S), ("embarked", S),
    ),
    "busy_slots": _schema(("person_id", L), ("slot_start", TS_NTZ), ("slot_end", TS_NTZ), ("title", S)),
    "work_hours": _schema(("person_id", L), ("work_day", DATE), ("day_start", TS_NTZ), ("day_end", TS_NTZ)),
    "meeting_requests": _schema(
        ("request_id", L), ("person_a", L), ("person_b", L), ("work_day", DATE), ("minutes", I),
    ),
    "weighted_values": _schema(("obs_id", L), ("series", S), ("val", D), ("wgt", D)),
    "area_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS_NTZ), ("html", S)),
    "listing_fixes": _schema(
        ("fix_id", L), ("mls_num", S), ("field", S), ("action", S), ("new_value", S), ("entered_at", TS_NTZ),
    ),
    "stored_files": _schema(("file_id", L), ("path", S), ("content", S)),
    "scraped_pages": _schema(
        ("page_id", L), ("url", S), ("kind", S), ("fetched_at", TS_NTZ), ("html", S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema; zone-less timestamps become UTC timestamps.

    `columns` narrows the read up front so only those columns are scanned.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    casts = {
        f.name: F.col(f.name).cast(T.TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df
