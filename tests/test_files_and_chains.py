"""Delimited folders, page chains and merges on small inputs built by the tests."""

import random

import pytest
from pyspark.sql import functions as F

from hearth.plans import listings


def walk(rows):
    """Follow every chain page by page."""
    canonical = {}
    for page, url, _ in sorted(rows):
        canonical.setdefault(url, page)
    urls, hrefs = {p: u for p, u, _ in rows}, {p: h for p, _, h in rows}
    target = lambda base, href: href if "://" in href else base[: base.rfind("/") + 1] + href
    aimed = {(target(u, h), p) for p, u, h in rows if h}
    found = set()
    for seed in canonical.values():
        if any(t == urls[seed] and p != seed for t, p in aimed):
            continue
        page, step, seen = seed, 0, set()
        while page is not None and page not in seen:
            found.add((seed, step, page, urls[page]))
            seen.add(page)
            page, step = canonical.get(target(urls[seed], hrefs[page])) if hrefs[page] else None, step + 1
    return found


def test_a_repeated_merge_keeps_its_rejects_once(spark, odd_dir, tmp_path):
    from hearth.sources.store import read_current

    raw = spark.read.parquet(f"{odd_dir}/listings_raw.parquet")
    undated = raw.limit(3).withColumn("date_scraped", F.lit("soon"))
    raw.unionByName(undated).write.parquet(f"{tmp_path}/tables/listings_raw.parquet")
    counts = []
    for _ in range(2):
        listings.merge_latest_job(spark, f"{tmp_path}/tables", f"{tmp_path}/listings")
        (batch,) = (tmp_path / "listings_rejects").iterdir()
        counts.append(read_current(spark, str(batch)).count())
    assert counts == [3, 3]
