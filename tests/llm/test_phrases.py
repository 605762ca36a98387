import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hearth.llm import phrases
from hearth.llm.phrases import collocations, frequent_prefixes


def ranked(docs, least, top):
    """All phrases counted one by one, as a direct statement of what the operator returns."""
    counts, words = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                for i in range(len(found) - size + 1):
                    key = lang, tuple(found[i:i + size])
                    counts[key] = counts.get(key, 0) + 1
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, phrase), a in often.items():
        inside = lambda other: any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
        if any(g == lang and len(p) > len(phrase) and b >= a and inside(p) for (g, p), b in often.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * words[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def check(spark, docs, least, top=2000, **kw):
    table = spark.createDataFrame(docs, "lang string, text string")
    got = [tuple(r) for r in collocations(table, least=least, top=top, **kw).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(docs, least, top)
    return got


def test_equals_a_direct_count(spark, monkeypatch):
    rng = random.Random(3)
    words = ["a", "b", "c", "dé", "E", "f\x01", "f", "\x02", "ü", "漢字"]
    docs = []
    for _ in range(300):
        text = "".join(rng.choice(words[: rng.choice([3, 10])]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " \x0b"]) for _ in range(rng.randint(0, 60)))
        docs.append((rng.choice(["en", "de", None, ""]), text))
    docs += [("en", None), (None, ""), ("en", "only once here"), ("fr", "b a " * 5000)]
    got = check(spark, docs, least=20)
    assert len(got) > 40
    check(spark, docs, least=20, top=7)
    # few rows a task, so that phrases lie across the ends of ranges
    monkeypatch.setattr("hearth.llm.phrases.TASK_ROWS", 40)
    check(spark, docs, least=20)


def test_an_empty_table_has_no_phrases(spark):
    assert check(spark, [], least=2) == []


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3_037_000_500
    counts = spark.range(1).selectExpr(f"{a}L as a", f"{a * 9}L as n", f"{a + 1}L as l", f"{a + 2}L as r")
    score = counts.selectExpr(
        "(cast(a as decimal(20)) * cast(n as decimal(20)) * 1000) div (cast(l as decimal(20)) * cast(r as decimal(20))) s"
    ).first().s
    assert score == 1000 * a * a * 9 // ((a + 1) * (a + 2))


def test_light_parts_are_abandoned_unless_a_neighbour_may_hold_more():
    first, second = np.array([0, 1, 1, 1, 2, 3]), np.array([5, 0, 0, 1, 0, -1])
    found = {(r, d): n for r, d, n in frequent_prefixes([first, second], np.array([1, 1, 1, 1, 1, 1]), 2)}
    assert {(int(first[r]), int(second[r]) if d > 1 else None): n for (r, d), n in found.items()} == {
        (0, None): 1, (0, 5): 1, (1, None): 3, (1, 0): 2, (3, None): 1,
    }


def test_suffixes_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_ROWS", 10)
    texts = [f"w{i} w{i + 1} w{i % 7}. w{i}".encode() for i in range(200)]
    batch = pa.record_batch({"lang": pa.array([b"en"] * 200), "text": pa.array(texts)})
    (chunk,) = phrases._chunks([batch])
    found = list(phrases._suffixes(chunk, np.full(512, 255, np.uint8)))
    assert len(found) > 10 and max(b.num_rows for b in found) <= 10
    assert sum(sum(b["n"].to_pylist()) for b in found) == 800


def test_packed_table_is_read_like_its_bits():
    rng = np.random.default_rng(3)
    bits, hashes = rng.random(4096) < 0.5, rng.integers(0, 2**64, 1000, np.uint64)
    assert (phrases._has_place(np.packbits(bits), hashes) == bits[hashes >> np.uint64(52)]).all()
