"""Predicts the verdicts of main-forum posts that have none yet, while posts arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.post_models import fit_verdicts, post_words, prob_wrong, verdict_rows
from hearth.plans.posts import MAIN_FORUM
from hearth.session import output_path
from hearth.streaming.posts import TABLE_FILES, VERSIONS, append_batches, latest_per_post, post_stream, versioned


def forecast_verdicts(spark: SparkSession, source_dir: str, model_path: str, table_root: str, checkpoint: str,
                      glob: str = "posts*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Stream posts past a stored verdict model and return the forecast of every post still without a verdict.

    Each batch appends its latest versions, with a probability where a verdict is missing. Reading
    keeps the latest version of every post, so one that gets its verdict later leaves the result.
    """
    model = PipelineModel.load(model_path)
    waiting = (F.col("forum") == MAIN_FORUM) & (F.col("tag") == "none")

    def scored(batch: DataFrame) -> DataFrame:
        rows = latest_per_post(versioned(batch))
        columns = rows.columns
        # other posts are only stored to supersede older versions, so their words aren't looked up
        rows = rows.withColumn("words", F.when(waiting, post_words(rows)).otherwise(F.array().cast("array<string>")))
        return model.transform(rows).select(*columns, F.when(waiting, prob_wrong(model)).alias("prob_wrong"))

    append_batches(post_stream(spark, source_dir, glob, files_per_batch), table_root, checkpoint, scored)
    latest = latest_per_post(spark.read.schema(f"{VERSIONS}, prob_wrong double").parquet(table_root))
    predicted = F.when(F.col("prob_wrong") > 0.5, "wrong").otherwise("not wrong")
    return latest.where(waiting).select("post_id", predicted.alias("predicted"), "prob_wrong")


def verdict_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store a model on all posts with a verdict, then stream the stored post table past it."""
    model_path = output_path(spark, "verdict_model")
    fit_verdicts(verdict_rows(spark, base_dir).checkpoint()).save(model_path)
    return forecast_verdicts(spark, base_dir, model_path, output_path(spark, "post_forecasts"),
                             output_path(spark, "post_forecasts_ckpt"), glob="posts.parquet", files_per_batch=TABLE_FILES)
