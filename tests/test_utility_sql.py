"""Utility jobs against SQL statements of what they return, on the sf0.01 tables and the odd tables."""

import math

import pytest
from pyspark.sql import functions as F

from hearth.plans import utilities as jobs
from hearth.plans import utilities_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (jobs.series_quantiles, sql.PERCENTILES_PER_SERIES),
    (jobs.series_weighted_slices, sql.WEIGHTED_SLICE_MEANS_AND_MEDIANS),
    (jobs.free_time_slots, sql.FREE_INTERVALS_PER_DAY),
    (jobs.meeting_slots, sql.COMMON_FREE_WINDOWS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, sf_dir, odd_dir, job, statement, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, base), duck(base), statement)


def test_approx_deciles_within_rank_error(spark, sf_dir):
    got = {(r["series"], r["k"]): r["value"] for r in jobs.series_quantiles_approx(spark, sf_dir).collect()}
    con = duck(sf_dir)
    for (series, k), value in got.items():
        n, le, lt = con.execute(
            "SELECT count(*), count(*) FILTER (WHERE val <= ?), count(*) FILTER (WHERE val < ?) "
            "FROM weighted_values WHERE series = ? AND val IS NOT NULL", [value, value, series]
        ).fetchone()
        p = k / 10
        if math.ceil((p - 0.01) * n) > math.floor((p + 0.01) * n) and le == lt + 1:
            continue  # no rank of a distinct value can fall within the tolerance for this n
        # Some position of the value among its ties has rank within 0.01 of p.
        assert (lt + 1) / n <= p + 0.01 and le / n >= p - 0.01, (series, k, value)


def test_weighted_slices_small_cases(spark):
    def run(vals, wgts, n):
        rows = [(i, "s", float(v), float(w)) for i, (v, w) in enumerate(zip(vals, wgts))]
        df = spark.createDataFrame(rows, "obs_id long, series string, val double, wgt double")
        out = jobs.weighted_slices(df, "series", "val", "wgt", "obs_id", n).orderBy("slice").collect()
        return [r["mean_value"] for r in out], [r["median_value"] for r in out]

    assert run(range(1, 102), [1] * 101, 1)[0] == [51.0]
    assert run([10, 20, 30, 40], [1, 2, 1, 4], 2) == ([20.0, 40.0], [20.0, 40.0])
    assert run([10, 20], [3, 1], 2) == ([10.0, 15.0], [10.0, 10.0])
    assert run([10, 10, 20], [1, 2, 1], 2) == ([10.0, 15.0], [10.0, 10.0])
