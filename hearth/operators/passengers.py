"""Feature operators for passenger manifests: tickets, cabins, titles and groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.columns import lookup, recode
from hearth.operators.grouped import group_stat_join

# Ticket: optional prefix (greedy up to the last space, or leading ASCII letters), then digits.
TICKET_PATTERN = r"^(.* |[A-Za-z]+)?([0-9]*)"

# Rare titles merged into two groups.
TITLE_RECODE = {
    "Jonkheer.": "Other", "Sir.": "Other", "Mme.": "Other", "Don.": "Other", "Dona.": "Other",
    "Lady.": "Other", "Mlle.": "Other", "Ms.": "Other",
    "Capt.": "Military", "Major.": "Military", "Col.": "Military",
}

# Ticket prefixes merged into families.
TICKET_FAMILIES = {
    "A/5": "A", "A/5.": "A", "A/4": "A", "A.5.": "A", "A4.": "A",
    "C.A.": "C", "CA": "C", "CA.": "C",
    "PC": "PP", "LP": "PP", "P/PP": "PP",
    "SOTON/O.Q.": "SOTON", "SOTON/O2": "SOTON", "SOTON/OQ": "SOTON",
    "STON/O2.": "STON", "STON/O 2.": "STON",
    "W./C.": "WC", "W/C": "WC",
    "F.C.": "FC", "F.C.C.": "FC",
    "S.O.C.": "SO", "S.O.P.": "SO", "S.P.": "SO",
}

# Deck letter to ordinal code; anything else (or no cabin) is 0.
DECK_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7, "T": 8}


def ticket_prefix(ticket: str | Column = "ticket") -> Column:
    t = F.col(ticket) if isinstance(ticket, str) else ticket
    return F.nullif(F.trim(F.regexp_extract(t, TICKET_PATTERN, 1)), F.lit(""))


def parse_ticket(df: DataFrame, col: str = "ticket") -> DataFrame:
    number = F.regexp_extract(F.col(col), TICKET_PATTERN, 2)
    first = F.substring(number, 1, 1)
    return df.withColumns({
        "prefix": ticket_prefix(col),
        "number": number,
        "digits": F.length(number).cast("int"),
        "first_digit": F.when(first.isin("1", "2", "3"), first.cast("int")).otherwise(0),
    })


def parse_cabin(df: DataFrame, col: str = "cabin") -> DataFrame:
    deck = F.nullif(F.regexp_extract(F.col(col), r"^(\w)", 1), F.lit(""))
    number = F.when(F.col(col).rlike(r"^\w[0-9]+$"), F.substring(F.col(col), 2, 1 << 20).cast("double"))
    area = (
        F.when(number < 40, 1).when(number < 80, 2).when(number < 200, 3).otherwise(0)
    )
    return df.withColumns({
        "deck": deck,
        "deck_code": F.when(F.col(col).isNull(), 0).otherwise(lookup(deck, DECK_CODES, 0)).cast("int"),
        "cabin_number": number,
        "ship_area": area.cast("int"),
    })


def extract_title(name: str | Column = "name") -> Column:
    """Word ending in '.' right after the last ', ' of the name, recoded; no match is 'Other'."""
    n = F.col(name) if isinstance(name, str) else name
    tail = F.substring_index(n, ", ", -1)
    raw = F.when(n.contains(", "), F.nullif(F.regexp_extract(tail, r"^(\w+\.)", 1), F.lit("")))
    return F.coalesce(recode(raw, TITLE_RECODE), F.lit("Other"))


def title_age(df: DataFrame) -> DataFrame:
    """Title, age filled with the exact median age of the title, and a maiden-name flag."""
    titled = df.withColumn("title", extract_title("name"))
    titled = group_stat_join(titled, ["title"], {"_title_median": F.median("age")})
    return titled.withColumns({
        "adjusted_age": F.coalesce(F.col("age"), F.col("_title_median")),
        "maiden_name": F.col("name").contains("(").cast("int"),
    }).drop("_title_median")


def ticket_groups(df: DataFrame) -> DataFrame:
    """Group size per exact ticket, the first holder's fare split over the group, and
    whether any holder travels with more than one parent/child."""
    out = group_stat_join(df, ["ticket"], {
        "group_size": F.count(F.lit(1)),
        "_first_fare": F.min_by("fare", "passenger_id"),
        "_any_children": F.max((F.col("parch") > 1).cast("int")),
    })
    shared = F.col("group_size") >= 2
    return out.withColumns({
        "fare_share": F.when(shared, F.col("_first_fare") / F.col("group_size")).otherwise(F.col("fare")),
        "with_children": F.when(shared, F.coalesce(F.col("_any_children"), F.lit(0))).otherwise(0).cast("int"),
    }).drop("_first_fare", "_any_children")


def with_split(df: DataFrame, label: str = "survived") -> DataFrame:
    return df.withColumn("split", F.when(F.col(label).isNotNull(), "train").otherwise("test"))


def class_fare_gap(df: DataFrame) -> DataFrame:
    """Fare minus the mean fare of its (split, class); splits are kept apart."""
    out = group_stat_join(with_split(df), ["split", "pclass"], {"_class_mean": F.avg("fare")})
    return out.withColumn("fare_class_diff", F.col("fare") - F.col("_class_mean")).drop("_class_mean")
