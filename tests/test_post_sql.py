"""Forum post jobs against SQL statements of what they return, on the sf0.01 tables and the odd tables."""

import pytest

from hearth.plans import posts as jobs
from hearth.plans import posts_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (jobs.extract_verdicts, sql.VERDICT_POSTS),
    (jobs.label_encoding, sql.TWO_CLASS_LABELS_AND_WEIGHTS),
    (jobs.top_words, sql.TOP_RAW_WORDS),
    (jobs.vocabulary, sql.CAPPED_VOCABULARY),
    (jobs.sequences, sql.PADDED_SEQUENCES),
    (jobs.bag_of_words, sql.BINARY_BAG_OF_WORDS),
    (jobs.balance_classes, sql.CAPPED_MAJORITY_VERDICT),
    (jobs.letter_counts, sql.LETTER_COUNTS_A_TO_Z),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, sf_dir, odd_dir, job, statement, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, base), duck(base), statement)


def test_ingest_replaces_stored_table(spark, sf_dir, tmp_path):
    root = str(tmp_path / "posts")
    first = jobs.ingest(spark, sf_dir, root)
    again = jobs.ingest(spark, sf_dir, root)
    assert_same(again, duck(sf_dir), sql.NORMALISED_DISTINCT_POSTS)
    assert first.count() == again.count()


def test_monthly_distinct_estimates_within_tolerance(spark, sf_dir):
    exact = {
        (f, m): n for f, m, n in duck(sf_dir).execute(
            "SELECT forum, CAST(date_trunc('month', make_timestamp(CAST(created_utc * 1000000 AS BIGINT))) AS DATE), "
            "count(DISTINCT post_id) FROM posts GROUP BY 1, 2").fetchall()
    }
    got = {(r["forum"], r["month"]): r["approx_posts"] for r in jobs.monthly_distinct_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        tolerance = 2 if n <= 100 else 0.15 * n
        assert abs(got[key] - n) <= tolerance, (key, n, got[key])
