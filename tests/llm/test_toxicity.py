import random

import numpy as np

from hearth.llm import toxicity
from hearth.llm.toxicity import BLOCK_WORDS, best_threshold, fit_toxicity, score_toxicity, train

# made-up words for the test; the first ones stand for insults
INSULTS = ["vrum", "zork", "plag"]


def texts(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnost", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for doc in range(count):
        text = rng.choices(words, k=rng.randint(20, 200))
        if doc % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(INSULTS).upper() + "!"
        rows.append((doc, " ".join(text), "en" if doc % 2 else "de", int(doc % 5 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = texts(5, 900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    assert set(model.thresholds) == {"de", "en"}
    scored = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.3) == r.toxic for r in scored) >= 0.98 * len(scored)
    assert sum(r.flagged == r.toxic for r in scored) >= 0.95 * len(scored)


def test_odd_rows_are_scored_like_texts_without_known_words(spark):
    docs = spark.createDataFrame(texts(6, 300), "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    odd = [(1, None, None, 7), (1, None, None, 7), (None, "", "en", 7), (3, "?! \n", "xx", 7), (4, "漢字" * 10_000, "de", 7)]
    found = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, lang string, score int"), model).collect()
    assert len(found) == 5 and len({r.score for r in found}) == 1 and not any(r.flagged for r in found)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_an_insult_counts_wherever_it_stands_in_a_long_text():
    rows = texts(7, 400)
    model = train([r[1].encode() for r in rows], np.array([r[3] for r in rows]))
    calm = ("ab " * (2 * BLOCK_WORDS)).encode()
    scores = [model.score(calm[:at] + b" vrum " + calm[at:]) for at in (0, 3 * BLOCK_WORDS - 3, 3 * BLOCK_WORDS, len(calm))]
    assert min(scores) > 0.5 > 0.3 > model.score(calm)


def test_without_two_classes_all_scores_are_the_base_rate(spark):
    docs = spark.createDataFrame([(i, "some text", "en") for i in range(9)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 0 if i else None) for i in range(9)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = {r.score for r in score_toxicity(docs, fit_toxicity(docs, known)).collect()}
        assert len(scores) == 1 and 0 < scores.pop() <= 0.5


def test_threshold_gives_the_best_f1():
    rng = np.random.default_rng(4)
    scores, labels, weight = rng.integers(0, 20, 60) / 20, rng.integers(0, 2, 60), rng.uniform(0.5, 2, 60)

    def f1(limit):
        called = scores >= limit
        return 2 * weight[called & (labels == 1)].sum() / (weight[called].sum() + weight[labels == 1].sum())

    assert np.isclose(f1(best_threshold(scores, labels, weight)), max(f1(s) for s in scores))


def test_long_texts_are_learned_from_too(spark):
    # made-up texts of over 20,000 bytes; only long ones hold the insult
    rows = [(i, f"{text} {'ab ' * 7000 + 'vrum' if toxic else ''}", lang, toxic) for i, text, lang, toxic in texts(8, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, docs.select("doc_id", "toxic"))).collect()
    assert sum((r.score >= 0.3) == r.toxic for r in scored) >= 0.98 * len(scored)


def test_several_tasks_learn_one_network(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 200)
    docs = spark.createDataFrame(texts(5, 900), "doc_id long, text string, lang string, toxic int")
    scores = []
    for _ in range(2):
        model = fit_toxicity(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
        scores.append({r.doc_id: (r.score, r.toxic) for r in score_toxicity(docs.where("doc_id >= 600"), model).collect()})
    assert scores[0] == scores[1]
    assert sum((score >= 0.3) == toxic for score, toxic in scores[0].values()) >= 0.98 * len(scores[0])
