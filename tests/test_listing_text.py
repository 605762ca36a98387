"""Listing text jobs against direct Python versions of their definitions."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hearth.operators import listings as L
from hearth.plans import listings as jobs

KEYS = ["pool", "theatre", "rented"]


def brute_context(text, keys=KEYS, n=50, prox=25, sep="..."):
    low = text.lower()
    hits = [i for k in keys for i in range(len(low) - len(k) + 1) if low[i:i + len(k)] == k]
    accepted = []
    for i in hits:
        if all(abs(i - j) >= prox for j in accepted):
            accepted.append(i)
    return sep.join(text[max(0, i - n): min(len(text) - 1, i + n) + 1] for i in accepted)


def brute_sentences(text, keys=KEYS, sep="|~*~|"):
    pieces, cur = [], ""
    for ch in text:
        cur += ch
        if ch == ".":
            pieces.append(cur)
            cur = ""
    if cur:
        pieces.append(cur)
    starts, pos = [], 0
    for p in pieces:
        starts.append(pos)
        pos += len(p)
    low = text.lower()
    seen = []
    for k in keys:
        for i in range(len(low) - len(k) + 1):
            if low[i:i + len(k)] == k:
                idx = max(j for j, s in enumerate(starts) if s <= i)
                if idx not in seen:
                    seen.append(idx)
    return sep.join(pieces[i] for i in seen)


def _descriptions(base):
    rows = duckdb.sql(
        f"SELECT DISTINCT mls_num, description FROM '{base}/listings_raw.parquet' WHERE description IS NOT NULL"
    ).fetchall()
    return rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_keyword_context_matches_definition(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    expected = sorted((m, brute_context(d)) for m, d in _descriptions(base))
    got = sorted((r["mls_num"], r["context"]) for r in jobs.keyword_context(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_keyword_sentences_matches_definition(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    expected = sorted((m, brute_sentences(d)) for m, d in _descriptions(base))
    got = sorted((r["mls_num"], r["sentences"]) for r in jobs.keyword_sentences(spark, base).collect())
    assert got == expected


def test_small_text_cases(spark):
    rows = [
        ("a", "1,200 sq ft plus 600 square feet", "main, ground, 2nd, bsmt", "heated pool."),
        ("b", "5000 sq ft lot", "main, 2nd, in betwn", "pool table"),
        ("c", "lot 5000 sq ft and 5000 sq ft. lot", "bsmt", "steps to the pool"),
        ("d", None, None, None),
    ]
    df = spark.createDataFrame(rows, "mls_num string, description string, room_floors string, extras string")
    area = {r["mls_num"]: r["text_sqft"] for r in L.text_area(df).collect()}
    assert area == {"a": 1800.0, "b": None, "c": None, "d": None}
    floors = {r["mls_num"]: r["f"] for r in df.select("mls_num", L.floor_names_count().alias("f")).collect()}
    assert floors == {"a": 2, "b": 2, "c": 1, "d": None}
    pool = {r["mls_num"]: r["pool"] for r in L.context_flags(df.withColumn("description", F.col("extras"))).collect()}
    assert pool == {"a": 1, "b": 0, "c": 0, "d": 0}
    lots = spark.createDataFrame([("x", "25 x 120 feet"), ("y", "0 x 100 feet"), ("z", None)], "mls_num string, lot_size string")
    got = {r["mls_num"]: (r["lot_front"], r["lot_depth"], r["lot_area"]) for r in L.lot_dimensions(lots).collect()}
    assert got == {"x": (25.0, 120.0, 3000.0), "y": (None, 100.0, None), "z": (None, None, None)}


BASE_AREA = re.compile(r"[0-9,]+ sq(uare)?\.? ?f(oo|ee)?t\.?")


def brute_text_area(text):
    """Every non-overlapping match of the area pattern, skipped when 'lot ' comes right
    before it, ' lot' right after it, or its number run starts inside a longer number."""
    if text is None:
        return None
    low = text.lower()
    total, found = 0.0, False
    for m in BASE_AREA.finditer(low):
        start, end = m.start(), m.end()
        run = re.match(r"[0-9,]+", m.group(0)).group(0)
        if low[max(0, start - 4):start] == "lot " or low[end:end + 4] == " lot":
            continue
        before = low[start - 1] if start else ""
        if before.isdigit() or before == "," or (before == "." and start >= 2 and low[start - 2].isdigit()):
            continue
        digits = run.replace(",", "")
        if digits:
            total += float(digits)
            found = True
    return total if found else None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_text_area_matches_definition(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{base}/listings_raw.parquet'").fetchall()
    cols = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM '{base}/listings_raw.parquet'").fetchall()]
    i = cols.index("description")
    expected = sorted(((r[0], r[cols.index("date_scraped")], r[cols.index("city")]), brute_text_area(r[i])) for r in rows)
    got = sorted(((r["mls_num"], r["date_scraped"], r["city"]), r["text_sqft"]) for r in jobs.text_area(spark, base).collect())
    assert got == expected
