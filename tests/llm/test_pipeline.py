from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm.common import table


def test_stages_keep_columns_and_take_effect(spark, sf_dir):
    docs, counts = table(spark, sf_dir, "documents"), []
    columns, kinds = docs.columns, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_dir).checkpoint()
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns and docs.dtypes == kinds
            left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 1000 > counts[0] == counts[1] > counts[2] > counts[3] > 500
    assert {r.doc_id for r in docs.select("doc_id").collect()} == left


def test_labelled_good_texts_stay(spark, sf_dir):
    docs = table(spark, sf_dir, "documents")
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf_dir).select("doc_id", F.lit(1).alias("kept"))
    labels = table(spark, sf_dir, "labels").join(docs.select("doc_id"), "doc_id").join(kept, "doc_id", "left")
    rate = {r.quality: r.rate for r in labels.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("rate")).collect()}
    assert rate[1] > 0.97 and rate[0] < 0.1


def test_a_shared_line_outlives_near_dedup(spark):
    words = [f"word{i * i % 7919}" for i in range(6000)]
    line = "this line stands in several documents of the table"
    texts = {i: f"{line}\nother{i} text{i} of{i} document{i}" for i in range(2, 7)}
    texts |= {1: " ".join(words), 9: " ".join(words) + "\n" + line}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.drop_common_lines(spark, docs, "")
    assert [r.doc_id for r in once.collect() if line in r.text] == [9]
    left = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_group(spark, once, "").collect()}
    assert set(left) == {2, 3, 4, 5, 6, 9} and line in left[9]


def test_columns_with_clashing_names_keep_their_values(spark, sf_dir):
    names = ["score", "n_lines", "n_dropped", "id", "version", "component_id"]
    docs = table(spark, sf_dir, "documents").where("doc_id < 200")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(0))) for c in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert all(r[c] == f"{c}{r.doc_id}" for r in docs.collect() for c in names)
    assert docs.count() > 50 and corpus_pipeline.pack_sequences(spark, docs, sf_dir).count() >= docs.count()


def test_null_ids_pass_and_empty_tables_stay_empty(spark, sf_dir):
    whole = table(spark, sf_dir, "documents").where("doc_id < 100")
    docs = whole.withColumn("doc_id", F.when(F.col("doc_id") % 10 > 0, F.col("doc_id")))
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 9 > 0, F.col("text")))
    for rows in (docs, whole.limit(0)):
        left = rows
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, sf_dir).checkpoint()
        assert (left.count() > 0) == (rows is docs)
