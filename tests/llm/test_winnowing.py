import random
import re

import pytest
from pyspark.sql import functions as F

import hearth.llm.winnowing as winnowing
from hearth.llm.winnowing import fingerprint_documents, likeness, selected, winnow_keys


def test_selection_follows_the_window_rule(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "a b c d e f", "a " * 40, "x" * 100, "y" * 24, "y" * 25, "É é 🙂 z\tq w e r t"]
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 60))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    # every gram's own hash, from windows of one, gives the reference its values
    rows = docs.select(
        "id", selected(winnow_keys(F.col("text"), 5, 1)).alias("all"), selected(winnow_keys(F.col("text"), 5, 6)).alias("kept")
    ).collect()
    for r in rows:
        hashes = [s["hash"] for s in r["all"]]
        words = [w for run in re.findall(r"[^ \t\n\x0b\x0c\r]+", texts[r.id] or "") for w in ([run] if len(run) <= 24 else run)]
        assert [s.position for s in r["all"]] == list(range(max(len(words) - 4, min(1, len(words)))))
        want = []
        for at in range(max(len(hashes) - 5, min(1, len(hashes)))):
            view = hashes[at:at + 6]
            spot = at + max(i for i, h in enumerate(view) if h == min(view))
            if spot not in want:
                want.append(spot)
        assert [s.position for s in r["kept"]] == want


@pytest.mark.parametrize("bucket", [7, 2000])
def test_every_text_meets_the_next_by_falling_id(spark, monkeypatch, bucket):
    monkeypatch.setattr(winnowing, "BUCKET_ROWS", bucket)
    rng = random.Random(bucket)
    ids = [*rng.sample(range(1000), 60), 10**15, -5, None]
    docs = {i: "".join(rng.choices("ab ñ🙂\n", k=rng.randint(0, 50))) for i in ids}
    docs[ids[3]] = None
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, next string")
    got = {r.doc_id: r for r in fingerprint_documents(frame).collect()}
    order = sorted((i for i in ids if i is not None), reverse=True) + [None]
    assert len(got) == len(ids)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, other = docs[doc] or "", docs[after] or ""
        assert got[doc].edited == text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert got[doc].n_chars == len(text) and 0 <= got[doc].near_edited <= 1 and 0 <= got[doc].near_next <= 1
    alone = fingerprint_documents(frame.limit(1)).first()
    assert alone.near_next == 1.0
    assert fingerprint_documents(frame.limit(0)).collect() == []


def test_one_more_character_leaves_the_fingerprint_alike(spark):
    rng = random.Random(8)
    signs = [chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(4000)]
    texts = [("".join(signs), "one"), (" ".join(signs), "two"), ("".join(rng.choices("abcdefgh", k=3000)), "three")]
    docs = spark.createDataFrame(texts, "text string, name string")
    keys = winnow_keys(F.col("text"))
    for before in ("x", "x "):
        near = docs.select(likeness(keys, winnow_keys(F.concat(F.lit(before), "text"))).alias("near"), likeness(keys, keys).alias("same"))
        assert all(r.near > 0.99 and r.same == 1 for r in near.collect())
