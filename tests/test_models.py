"""Model jobs: out-of-fold honesty and quality against simple baselines."""

import math
import os

import duckdb
from pyspark.sql import functions as F
from hearth.plans import post_models


def _majority(sf_dir):
    counts = dict(duckdb.sql(f"SELECT survived, count(*) FROM '{sf_dir}/passengers.parquet' WHERE survived IS NOT NULL GROUP BY 1").fetchall())
    return max(counts.values()) / sum(counts.values())


def test_verdict_classifier_beats_majority():
    from hearth.session import build_session

    spark = build_session()
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = post_models.verdict_classifier(spark, base)
    acc = out.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    rows = post_models.verdict_rows(spark, base)
    from hearth.operators.grouped import hash_split

    train = hash_split(rows, "post_id", 0.25, 3).filter(F.col("split") == "train")
    counts = [r["count"] for r in train.groupBy("label_text").count().collect()]
    assert acc > max(counts) / sum(counts)
    assert out.filter((F.col("prob_wrong") < 0) | (F.col("prob_wrong") > 1)).count() == 0


def test_verdict_classifier_learns_from_words_rarer_than_thousands_of_others(spark, tmp_path):
    from hearth.sources.tables import SCHEMAS

    common = " ".join(f"common{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(3100))
    # posts made up for this test: one rare word tells the verdict
    posts = [
        {"post_id": f"p{i}", "forum": "am_i_wrong_here", "feed": "top", "created_utc": 1.57e9 + i, "title": "title",
         "selftext": f"{common} {'shouted' if i % 2 else 'apologised'}", "link_flair_text": "Wrong" if i % 2 else "Not Wrong"}
        for i in range(80)
    ]
    schema = SCHEMAS["posts"]
    rows = [tuple(p.get(c) for c in schema.names) for p in posts]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/posts.parquet")
    scores = post_models.verdict_metrics(spark, str(tmp_path)).first()
    assert scores["n"] > 5 and scores["accuracy"] == 1


def test_relational_jobs_stay_on_the_jvm(spark, sf_dir):
    """No Python evaluation in the plans of the relational jobs."""
    from hearth.plans import listings, passengers, posts, utilities

    jobs = [passengers.ticket_groups, passengers.title_age, passengers.fare_density, listings.typed_fields,
            listings.context_flags, listings.nearest_station, listings.keyword_context, posts.sequences,
            posts.vocabulary, utilities.free_time_slots, utilities.meeting_slots, utilities.series_weighted_slices]
    for job in jobs:
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")), job.__name__


def test_scans_read_only_needed_columns(spark, sf_dir):
    """Column pruning and filter pushdown reach the Parquet scan."""
    from hearth.plans import passengers, posts

    plan = passengers.survival_rates(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<survived:int,pclass:int,sex:string>" in plan
    assert "IsNotNull(survived)" in plan
    plan = posts.letter_counts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<selftext:string>" in plan


def test_verdict_scores_on_known_predictions(spark, sf_dir):
    train = spark.createDataFrame([("wrong",)] * 3 + [("not wrong",)], "label_text string")
    scored = spark.createDataFrame(
        [("a", "wrong", "wrong", 0.8), ("a", "not wrong", "wrong", 1.0)], "post_id string, actual string, predicted string, prob_wrong double"
    )
    row = post_models.verdict_scores(train, scored).first()
    assert (row["n"], row["accuracy"], row["majority_rate"]) == (2, 0.5, 0.75)
    assert abs(row["log_loss"] - (-math.log(0.8) - math.log(1e-7)) / 2) < 1e-6
    assert tuple(post_models.verdict_scores(train, scored.limit(0)).first()) == (0, None, None, None)
    whole = post_models.verdict_metrics(spark, sf_dir).first()
    assert whole["n"] > 0 and whole["accuracy"] > whole["majority_rate"]
