"""Streaming jobs: the final tables after several micro-batches and a restart."""

import os

import pyarrow.parquet as pq

from hearth.plans import posts_sql as sql
from hearth.streaming import posts as S
from tests.compare import assert_same, duck


def _split_posts(sf_dir, folder, parts):
    table = pq.read_table(os.path.join(sf_dir, "posts.parquet"))
    # Reversed order, so late rows arrive first.
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"posts_{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _folder_of_parts(sf_dir, tmp_path):
    """The stored tables with posts.parquet as a folder of several files, as Spark writes tables."""
    (tmp_path / "posts.parquet").mkdir()
    _split_posts(sf_dir, str(tmp_path / "posts.parquet"), 3)
    return str(tmp_path)


def test_daily_counts_of_a_table_in_several_files(spark, sf_dir, tmp_path):
    out = S.daily_counts_job(spark, _folder_of_parts(sf_dir, tmp_path))
    assert_same(out, duck(sf_dir), sql.DISTINCT_POSTS_PER_FORUM_AND_DAY)


def test_upsert_of_a_table_in_several_files(spark, sf_dir, tmp_path):
    assert_same(S.stream_upsert_job(spark, _folder_of_parts(sf_dir, tmp_path)), duck(sf_dir), sql.LATEST_VERSION_PER_POST)


def test_verdict_history_of_a_table_in_several_files(spark, sf_dir, tmp_path):
    assert_same(S.verdict_history_job(spark, _folder_of_parts(sf_dir, tmp_path)), duck(sf_dir), sql.VERDICT_PERIODS_PER_POST)


def test_upsert_survives_restart(spark, sf_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_posts(sf_dir, str(staged), 4)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for p in paths[:2]:
        os.rename(p, src / os.path.basename(p))
    S.upsert_latest(spark, str(src), table, ckpt)
    for p in paths[2:]:
        os.rename(p, src / os.path.basename(p))
    final = S.upsert_latest(spark, str(src), table, ckpt)
    assert_same(final, duck(sf_dir), sql.LATEST_VERSION_PER_POST)


def test_daily_counts_over_batches(spark, sf_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    _split_posts(sf_dir, str(src), 3)
    out = S.daily_distinct_counts(spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"))
    assert_same(out, duck(sf_dir), sql.DISTINCT_POSTS_PER_FORUM_AND_DAY)


def test_verdict_history_is_the_same_for_any_split_and_for_repeats(spark, sf_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    _split_posts(sf_dir, str(src), 3)
    root = str(tmp_path / "history")
    periods = S.verdict_history(spark, str(src), root, str(tmp_path / "progress"))
    assert_same(periods, duck(sf_dir), sql.VERDICT_PERIODS_PER_POST)
    # with its progress lost, every batch runs again over the same table
    again = S.verdict_history(spark, str(src), root, str(tmp_path / "progress-lost"))
    assert_same(again, duck(sf_dir), sql.VERDICT_PERIODS_PER_POST)


def test_returning_verdict_starts_a_new_period(spark):
    pulls = [("p", 1, "top", "Wrong"), ("p", 2, "hot", " wrong "), ("p", 3, "top", None), ("p", 3, "hot", "Wrong"), ("p", 4, "top", "WRONG")]
    df = spark.createDataFrame(pulls, "post_id string, fetched_at long, feed string, link_flair_text string")
    got = [tuple(r) for r in S.verdict_periods(df.withColumn("fetched_at", df.fetched_at.cast("timestamp"))).selectExpr(
        "period", "tag", "unix_timestamp(valid_from)", "unix_timestamp(valid_to)").orderBy("period").collect()]
    assert got == [(1, "wrong", 1, 3), (2, "none", 3, 4), (3, "wrong", 4, None)]
