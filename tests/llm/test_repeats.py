import random
from collections import Counter

import pytest

import hearth.llm.repeats as repeats
from hearth.llm.repeats import anchors, drop_repeats


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), runs))
    return out


def corpus(rng):
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [letters(rng.randint(15, 80)) for _ in range(12)]
    texts = [None, "", "a" * 100, "ab" * 60, "a" * 19, letters(20), letters(21)]
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.6 else letters(rng.randint(0, 40)) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    return texts + texts[20:30]


@pytest.mark.parametrize("group_rows", [2000, 3])
def test_removed_bytes_match_a_direct_search(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    texts = corpus(random.Random(group_rows))
    ids = [*range(len(texts) - 2), None, 5]
    frame = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, bytes string")
    got = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeats(frame, length=20).collect())
    assert got == Counter((i, *row) for i, row in zip(ids, plain(texts, 20)))
    assert drop_repeats(frame.limit(0)).collect() == []


def test_copied_passages_around_the_length_limit(spark):
    """Passages of 50 words and more, some shorter and some longer than 400 bytes, copied into other texts."""
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(n))
    passages = [words(n) for n in (50, 52, 55, 60, 70, 90, 120)] + [words(200)[:n] for n in (399, 400, 401)]
    assert min(map(len, passages)) < 400 < max(map(len, passages))
    texts = [f"{words(rng.randint(0, 40))} {p} {words(rng.randint(0, 40))}" for p in passages for _ in range(3)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeats(frame, length=400).collect()}
    assert got == dict(enumerate(plain(texts, 400)))
    assert {i // 3 for i, r in got.items() if r[2]} == {i for i, p in enumerate(passages) if len(p) >= 398}


def test_anchors_cover_every_window_across_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    repeats._powers.cache_clear()
    text = bytes(random.Random(1).choices(b"abc", k=500))
    _, at, first, last = anchors(text + text, 20)
    starts = [s for a, b in zip(first, last) for s in range(a, b + 1)]
    assert starts == list(range(981)) and all(a <= p <= a + 10 for p, a in zip(at, last))
    repeats._powers.cache_clear()


def test_anchors_are_sparse():
    text = bytes(random.Random(3).choices(b"abcdefgh ", k=50_000))
    assert len(anchors(text, 400)[0]) < 1.2 * 2 * 50_000 / 202
