"""Forecasts of missing verdicts: accuracy on blanked posts, and the same result for any split of the stream."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearth.plans.post_models import fit_verdicts, verdict_rows
from hearth.plans.posts import TWO_CLASS
from hearth.streaming import forecasts


@pytest.fixture(scope="module")
def blanked(spark, sf_dir, tmp_path_factory):
    """Posts of the larger table with every fifth verdict post's flair removed, and the removed labels."""
    folder = str(tmp_path_factory.mktemp("blanked"))
    source = os.path.join(os.path.dirname(sf_dir), "sf0.1", "posts.parquet")
    tags = ", ".join(f"'{t}'" for t in TWO_CLASS)
    duckdb.sql(f"""
        CREATE OR REPLACE TEMP TABLE hidden AS
        SELECT post_id, max_by(lower(link_flair_text), fetched_at) AS tag FROM '{source}'
        WHERE forum = 'am_i_wrong_here' AND lower(link_flair_text) IN ({tags}) AND hash(post_id) % 5 = 0 GROUP BY post_id""")
    duckdb.sql(f"""
        COPY (SELECT * REPLACE (CASE WHEN post_id IN (SELECT post_id FROM hidden) THEN NULL ELSE link_flair_text END
              AS link_flair_text) FROM '{source}') TO '{folder}/posts.parquet' (FORMAT parquet)""")
    return folder, {post: TWO_CLASS[tag] for post, tag in duckdb.sql("SELECT post_id, tag FROM hidden").fetchall()}


def test_blanked_verdicts_are_forecast_better_than_by_the_commoner_label(spark, blanked):
    folder, hidden = blanked
    got = {r.post_id: r for r in forecasts.verdict_forecast_job(spark, folder).collect()}
    assert set(hidden) <= set(got) and len(hidden) >= 100
    assert all(0 <= r.prob_wrong <= 1 and (r.predicted == "wrong") == (r.prob_wrong > 0.5) for r in got.values())
    right = sum(got[post].predicted == label for post, label in hidden.items()) / len(hidden)
    labels = list(hidden.values())
    assert right > max(labels.count(label) for label in set(labels)) / len(labels)


def test_splits_restarts_and_repeats_change_nothing(spark, sf_dir, tmp_path):
    model = f"{tmp_path}/model"
    fit_verdicts(verdict_rows(spark, sf_dir)).save(model)
    posts = pq.read_table(os.path.join(sf_dir, "posts.parquet"))
    run = lambda source, name: {tuple(r) for r in forecasts.forecast_verdicts(
        spark, str(source), model, f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress").collect()}
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    whole.mkdir()
    parts.mkdir()
    pq.write_table(posts, whole / "posts.parquet")
    want = run(whole, "a")
    backwards = posts.take(list(range(posts.num_rows - 1, -1, -1)))
    half = posts.num_rows // 2
    pq.write_table(backwards.slice(0, half), parts / "posts_1.parquet")
    run(parts, "b")
    pq.write_table(backwards.slice(half), parts / "posts_2.parquet")
    pq.write_table(backwards.slice(half - 50, 100), parts / "posts_3.parquet")
    assert run(parts, "b") == want
    latest = spark.read.parquet(str(whole)).groupBy("post_id").agg(F.max_by("link_flair_text", F.struct(
        "fetched_at", "feed", "link_flair_text")).alias("flair"), F.first("forum").alias("forum"))
    assert {r[0] for r in want} == {r[0] for r in latest.where("flair is null and forum = 'am_i_wrong_here'").collect()}


def test_a_table_in_several_files_gives_the_same_posts(spark, sf_dir, tmp_path):
    posts, folder = pq.read_table(os.path.join(sf_dir, "posts.parquet")), tmp_path / "posts.parquet"
    folder.mkdir()
    half = posts.num_rows // 2
    pq.write_table(posts.slice(0, half), folder / "part-0.parquet")
    pq.write_table(posts.slice(half), folder / "part-1.parquet")
    ids = lambda source: {r.post_id for r in forecasts.verdict_forecast_job(spark, str(source)).collect()}
    found = ids(tmp_path)
    assert found and found == ids(sf_dir)
