"""Two-class verdict classifier for main-forum posts, trained on title and body text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import tokens
from hearth.operators.grouped import hash_split
from hearth.plans.posts import TWO_CLASS, full_text, verdict_posts
from hearth.session import shared_dir, stable_path
from hearth.sources.store import replace_table


def post_words(df: DataFrame) -> Column:
    """Words of title and body; of the title alone if there is no body."""
    return F.coalesce(tokens(full_text(df)), tokens(F.col("title")))


def verdict_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = verdict_posts(spark, base_dir)
    label = F.create_map(*[F.lit(x) for kv in TWO_CLASS.items() for x in kv])[F.col("tag")]
    return posts.select("post_id", label.alias("label_text"), post_words(posts).alias("words"))


def fit_verdicts(train: DataFrame, least_posts: int = 5) -> PipelineModel:
    """An L2 logistic regression on a binary bag of the words found in `least_posts` training posts or more.

    Rarer words fit the few posts that hold them and mislead on others. If all words are rarer, all count.
    """
    found = train.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    sizes = found.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("count") >= least_posts).alias("common")).first()
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=max(sizes["common"] or sizes["all"], 1),
                        minDF=float(least_posts if sizes["common"] else 1), binary=True),
        LogisticRegression(regParam=0.05, elasticNetParam=0.0, maxIter=100),
    ]).fit(train)


def prob_wrong(model: PipelineModel) -> Column:
    """Probability of the label 'wrong' in what the model's transform returns."""
    labels = model.stages[0].labels
    return vector_to_array("probability")[labels.index("wrong") if "wrong" in labels else 1]


def scored_verdicts(spark: SparkSession, base_dir: str, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Training posts, and held-out posts with the predicted label and P(wrong), by all words of the training posts."""
    shared_dir(spark)
    rows = hash_split(verdict_rows(spark, base_dir), "post_id", 0.25, seed).checkpoint(eager=True)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    model = fit_verdicts(train, least_posts=1)
    names = F.create_map(*[F.lit(x) for i, v in enumerate(model.stages[0].labels) for x in (float(i), v)])
    out = model.transform(test).select(
        "post_id", F.col("label_text").alias("actual"), names[F.col("prediction")].alias("predicted"),
        prob_wrong(model).alias("prob_wrong"),
    ).checkpoint(eager=True)
    return train, out


def verdict_scores(train: DataFrame, scored: DataFrame, floor: float = 1e-7) -> DataFrame:
    """One row: held-out posts, accuracy, log loss with probabilities kept `floor` from 0 and 1,
    and the share of the commoner label in training; all but the count are null without held-out posts."""
    counts = train.groupBy("label_text").count().agg((F.max("count") / F.sum("count")).alias("share")).first()
    wrong = F.col("prob_wrong")
    p = F.when(F.col("actual") == "wrong", wrong).otherwise(1 - wrong)
    p = F.least(F.greatest(p, F.lit(floor)), F.lit(1 - floor))
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("n"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg(-F.log(p)).alias("log_loss"),
        F.when(n > 0, F.lit(counts["share"]).cast("double")).alias("majority_rate"),
    )


def verdict_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and log loss of the verdict classifier on held-out posts, beside the majority guess."""
    return verdict_scores(*scored_verdicts(spark, base_dir))


def verdict_classifier(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Held-out posts with the predicted label and P(wrong); accuracy and log loss are written as a table."""
    train, out = scored_verdicts(spark, base_dir)
    replace_table(verdict_scores(train, out), output_dir or stable_path(spark, "verdict_classifier_metrics"))
    return out
