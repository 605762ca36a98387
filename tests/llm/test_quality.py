import random

from hearth.llm.quality import fit_quality, score_quality


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for doc in range(900):
        text = rng.choices(words, k=rng.randint(30, 200))
        # made-up junk for the test: symbols between words
        rows.append((doc, (" " if doc % 3 else " ### $$ ").join(text), int(doc % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id < 600").select("doc_id", "quality"))
    scored = score_quality(docs.where("doc_id >= 600"), model).collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert right >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (None, "a b")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_without_two_classes_all_scores_are_the_base_rate(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 if i else None) for i in range(9)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = {r.score for r in score_quality(docs, fit_quality(docs, known)).collect()}
        assert len(scores) == 1 and 0.5 <= scores.pop() < 1
