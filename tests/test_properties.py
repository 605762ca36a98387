"""Properties and small worked cases of operators without a SQL statement."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from hearth.operators.grouped import global_rank, stratified_folds
from hearth.operators.intervals import free_intervals
from hearth.plans import passengers as P


def test_folds_partition_and_balance(spark, sf_dir):
    out = P.folds(spark, sf_dir).collect()
    labels = dict(duckdb.sql(f"SELECT passenger_id, survived FROM '{sf_dir}/passengers.parquet' WHERE survived IS NOT NULL").fetchall())
    by_repeat = {}
    for r in out:
        by_repeat.setdefault(r["repeat"], []).append(r)
    assert sorted(by_repeat) == list(range(1, 11))
    partitions = set()
    for rows in by_repeat.values():
        assert sorted(r["passenger_id"] for r in rows) == sorted(labels)
        for lab in (0, 1):
            sizes = [sum(1 for r in rows if r["fold"] == f and labels[r["passenger_id"]] == lab) for f in range(5)]
            assert max(sizes) - min(sizes) <= 1
        partitions.add(tuple(sorted((r["passenger_id"], r["fold"]) for r in rows)))
    assert len(partitions) > 1


def test_holdout_share(spark):
    base = spark.range(20000).withColumnRenamed("id", "passenger_id")
    from hearth.operators.grouped import hash_split

    share = hash_split(base, "passenger_id", 0.25, 3).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.25) < 0.01


def test_global_rank_is_a_permutation(spark):
    rows = [(i % 7, random.Random(i).random()) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    ranked = global_rank(df, [F.col("v")], "r", partition_cols=["g"]).collect()
    for g in range(7):
        mine = sorted((r["v"], r["r"]) for r in ranked if r["g"] == g)
        assert [r for _, r in mine] == list(range(1, len(mine) + 1))


def test_free_intervals_small_case(spark):
    from datetime import datetime

    def t(h):
        return datetime(2020, 3, 2, h)

    win = spark.createDataFrame([(1, t(0).date(), t(8), t(17))], "person_id long, work_day date, day_start timestamp, day_end timestamp")
    busy = spark.createDataFrame([(1, t(9), t(10)), (1, t(12), t(13)), (1, t(12), t(13)), (1, t(15), t(14))],
                                 "person_id long, slot_start timestamp, slot_end timestamp")
    got = sorted((r["free_start"].hour, r["free_end"].hour) for r in free_intervals(win, busy).collect())
    assert got == [(8, 9), (10, 12), (13, 17)]


def test_ticket_group_small_case(spark):
    from hearth.operators.passengers import ticket_groups

    rows = [(1, "T1", 30.0, 0), (2, "T1", 30.0, 2), (3, "T1", 30.0, 1), (4, "L", 9.0, 2)]
    df = spark.createDataFrame(rows, "passenger_id long, ticket string, fare double, parch int")
    got = {r["passenger_id"]: (r["fare_share"], r["with_children"]) for r in ticket_groups(df).collect()}
    assert got == {1: (10.0, 1), 2: (10.0, 1), 3: (10.0, 1), 4: (9.0, 0)}


def test_cut(spark):
    from hearth.operators.clean import cut

    df = spark.createDataFrame([(0.0,), (20.0,), (20.5,), (60.0,), (79.0,), (None,)], "age double")
    got = [r["b"] for r in cut(df, "age", 20, "b").orderBy(F.asc_nulls_last("age")).collect()]
    assert got == [None, 1, 2, 3, None, None]


def test_apply_patches_sets_null_and_values(spark):
    from hearth.operators.clean import apply_patches

    df = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, s string")
    patches = spark.createDataFrame([("a", None, "z", True, True)], "k string, n int, s string, n__set boolean, s__set boolean")
    got = {r["k"]: (r["n"], r["s"]) for r in apply_patches(df, patches, "k", ["n", "s"]).collect()}
    assert got == {"a": (None, "z"), "b": (2, "y")}


def test_pca_matches_numpy(spark, sf_dir):
    cols = ["pclass", "age", "sibsp", "parch", "fare"]
    data = np.array(duckdb.sql(f"SELECT {', '.join(cols)} FROM '{sf_dir}/passengers.parquet'").fetchall(), dtype=float)
    for j in range(data.shape[1]):
        col = data[:, j]
        col[np.isnan(col)] = np.median(col[~np.isnan(col)])
    want = np.sort(np.linalg.eigvalsh(np.cov(data, rowvar=False, bias=True)))[::-1]
    got = [r["variance"] for r in P.pca(spark, sf_dir).orderBy("component").collect()]
    assert np.allclose(got, want, rtol=1e-9)


def _betacf(a, b, x):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / d
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 / (1.0 + aa * d)
        c = 1.0 + aa / c
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 / (1.0 + aa * d)
        c = 1.0 + aa / c
        h *= d * c
    return h


def _two_sided_p(t, df):
    x = df / (df + t * t)
    a, b = df / 2.0, 0.5
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(math.log(x) * a + math.log(1 - x) * b + lbeta)
    return front * _betacf(a, b, x) / a if x < (a + 1) / (a + b + 2) else 1 - front * _betacf(b, a, 1 - x) / b


def test_missingness_tests_match_direct_computation(spark, sf_dir):
    rows = duckdb.sql(f"SELECT survived, age, fare, cabin, embarked FROM '{sf_dir}/passengers.parquet' WHERE survived IS NOT NULL").fetchall()
    got = {r["column"]: r for r in P.missingness(spark, sf_dir).collect()}
    for i, col in enumerate(["age", "fare", "cabin", "embarked"], start=1):
        g1 = [float(r[0]) for r in rows if r[i] is None]
        g2 = [float(r[0]) for r in rows if r[i] is not None]
        r = got[col]
        assert (r["n_missing"], r["n_present"]) == (len(g1), len(g2))
        if not g1 or not g2:
            assert r["t"] is None
            continue
        m1, m2 = sum(g1) / len(g1), sum(g2) / len(g2)
        ss = sum((v - m1) ** 2 for v in g1) + sum((v - m2) ** 2 for v in g2)
        df = len(g1) + len(g2) - 2
        t = (m1 - m2) / math.sqrt(ss / df * (1 / len(g1) + 1 / len(g2)))
        assert math.isclose(r["t"], t, rel_tol=1e-9) and r["df"] == df
        assert math.isclose(r["p_value"], _two_sided_p(t, df), rel_tol=1e-6, abs_tol=1e-12)


def test_term_screen_matches_direct_computation(spark):
    import os
    import re as _re

    from hearth.plans import listings as L

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{base}/listings_raw.parquet'").fetchall()
    cols = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM '{base}/listings_raw.parquet'").fetchall()]
    docs = []
    for r in rows:
        price_digits = _re.sub("[^0-9]", "", r[cols.index("sold_price")] or "")
        desc = r[cols.index("description")]
        if desc is None or not price_digits:
            continue
        toks = [t for t in _re.sub(r"[0-9!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]", " ", desc.lower()).split(" ") if t]
        docs.append((float(price_digits), toks))
    n_all = len(docs)
    occ, with_term = {}, {}
    for price, toks in docs:
        for t in toks:
            occ[t] = occ.get(t, 0) + 1
        for t in set(toks):
            with_term.setdefault(t, []).append(price)
    tests = []
    for term, count in occ.items():
        g1 = with_term[term]
        if count < 50 or term in ("and", "or", "of", "to") or not (50 < len(g1) < n_all):
            continue
        g2_n = n_all - len(g1)
        tot = sum(p for p, _ in docs)
        m1, m2 = sum(g1) / len(g1), (tot - sum(g1)) / g2_n
        ss1 = sum((p - m1) ** 2 for p in g1)
        ss2 = sum((p - m2) ** 2 for p, toks in docs if term not in toks)
        df = n_all - 2
        t = (m1 - m2) / math.sqrt((ss1 + ss2) / df * (1 / len(g1) + 1 / g2_n))
        tests.append((term, count, len(g1), m1 - m2, t, _two_sided_p(t, df)))
    tests.sort(key=lambda x: x[5])
    m = len(tests)
    adjusted, running = {}, 1.0
    for rank in range(m, 0, -1):
        term, *_, p = tests[rank - 1]
        running = min(running, p * m / rank)
        adjusted[term] = min(1.0, running)
    want = {x[0]: x for x in tests if adjusted[x[0]] < 1e-8}
    got = {r["term"]: r for r in L.term_screen(spark, base).collect()}
    assert set(got) == set(want)
    for term, (_, count, n_docs, diff, t, p) in want.items():
        r = got[term]
        assert (r["occurrences"], r["n_docs"]) == (count, n_docs)
        assert math.isclose(r["price_diff"], diff, rel_tol=1e-9) and math.isclose(r["t"], t, rel_tol=1e-6)
        assert math.isclose(r["p_value"], p, rel_tol=1e-4)


def test_group_quantiles_sort_path_matches_in_memory_path(spark):
    from hearth.operators.grouped import group_quantiles_exact

    rng = random.Random(9)
    rows = [(g, float(rng.randint(0, 50))) for g in ("a", "b") for _ in range(137)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.9, 1.0]
    mem = sorted((r["g"], r["k"], r["value"]) for r in group_quantiles_exact(df, "g", "v", probs).collect())
    srt = sorted((r["g"], r["k"], r["value"]) for r in group_quantiles_exact(df, "g", "v", probs, distinct_in_memory=0).collect())
    assert [(g, k) for g, k, _ in mem] == [(g, k) for g, k, _ in srt]
    assert all(math.isclose(a[2], b[2], rel_tol=1e-12) for a, b in zip(mem, srt))


def test_small_text_and_field_cases(spark):
    from hearth.functions.text import keyword_context, pad_tail
    from hearth.operators.listings import area_stats_typed, typed_fields

    df = spark.createDataFrame([([1, 2], "abcdefghij")], "ids array<int>, t string")
    row = df.select(
        pad_tail(F.col("ids"), 3).alias("short"),
        pad_tail(F.array(*[F.lit(i) for i in (1, 2, 3, 4)]), 3).alias("long"),
        keyword_context(F.col("t"), ["E"], 2, 1).alias("ctx"),
    ).first()
    assert row["short"] == [1, 2, 0] and row["long"] == [2, 3, 4]
    assert row["ctx"] == ""
    lowered = df.select(keyword_context(F.col("t"), ["e"], 2, 1).alias("ctx")).first()["ctx"]
    assert lowered == "cdefg"
    names = ["mls_num", "beds", "baths", "parking", "garage_spaces", "sqft_range", "age", "sqft_calc", "n_rooms"]
    beds = spark.createDataFrame([("x", "3+1", "2", "no", "1.0", "1100–1500 sq. ft.", "New years", 0, 5),
                                  ("y", "4", None, "2", None, "N/A sq. ft.", "6-15 years", 900, 0)],
                                 ", ".join(f"{n} {'int' if n in ('sqft_calc', 'n_rooms') else 'string'}" for n in names))
    got = {r["mls_num"]: r for r in typed_fields(beds).collect()}
    assert (got["x"]["beds_n"], got["x"]["beds_other"], got["x"]["beds_total"]) == (3, 1, 4)
    assert (got["y"]["beds_n"], got["y"]["beds_other"], got["y"]["beds_total"]) == (4, 0, 4)
    assert got["x"]["parking_n"] == 0 and got["x"]["garage_spaces_n"] == 1 and got["y"]["garage_spaces_n"] == 0
    assert got["x"]["sqft_band"] == 1300.0 and got["y"]["sqft_band"] is None
    assert got["x"]["age_years"] == 1.0 and got["x"]["sqft_calc_n"] is None and got["y"]["n_rooms_n"] is None
    cols = ["mls_num", "sold_date", "median_age", "median_income", "owner_renter_divide", "pop_density",
            "total_owners", "hh_size", "college_educated", "total_renters", "total_pop"]
    stats = spark.createDataFrame([("x", "SOLD Mar 05, 2020", "35", "$84,512", "62% / 38%", "6,002", "1", "2.5", "45%", "2", "3"),
                                   ("y", "junk", "x", "", None, None, None, None, None, None, None)],
                                  ", ".join(f"{c} string" for c in cols))
    s = {r["mls_num"]: r for r in area_stats_typed(stats).collect()}
    assert str(s["x"]["sold_date"]) == "2020-03-05" and s["x"]["median_income"] == 84512.0
    assert (s["x"]["owner_pct"], s["x"]["renter_pct"]) == (0.62, 0.38)
    assert s["y"]["sold_date"] is None and s["y"]["median_income"] is None and s["y"]["owner_pct"] is None
