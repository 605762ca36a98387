import random
from collections import Counter

from pyspark.sql import functions as F

from hearth.llm.decontamination import _blocks, find_passages, word_simhash


def similarity(a, b):
    grams = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    a, b = grams(a), grams(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_passages_match_a_search_over_all_windows(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = {i: prose(rng.randint(15, 60)) for i in range(12)} | {20: ["one", "two"], 21: None, 22: ["again"] * 12}
    docs = {}
    for doc in range(80):
        words, item = prose(rng.randint(0, 150)), list(items[rng.randrange(12)])
        if doc % 2:
            for _ in range(doc % 4 // 2 * rng.randint(1, 2)):  # made-up edits for the test
                at = rng.choice([0, len(item) - 1, rng.randrange(len(item))])
                item[at:at + 1] = rng.choice([[], ["new"], ["New", item[at]]])
            at = rng.randint(0, len(words))
            words[at:at] = item
        docs[doc] = words
    docs[90] = ["again"] * 40
    join = lambda w: None if w is None else " ".join(w).upper()
    found = find_passages(
        spark.createDataFrame([(d, join(w), 0) for d, w in [*docs.items(), (91, None), (92, []), (None, items[1])]], "doc_id long, text string, start int"),
        spark.createDataFrame([(i, join(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
    lower = lambda w: [x.lower() for x in w]
    want = {}
    for doc, words in docs.items():
        for item, passage in items.items():
            if passage and len(passage) > 4:
                n = len(passage)
                best = max(similarity(lower(words[i:i + n]), lower(passage)) for i in range(max(1, len(words) - 4)))
                if best >= 0.8:
                    want[doc, item] = round(best, 9)
    assert got == want and len(want) > 30


def test_blocks_lose_no_pair_within_the_radius(spark):
    rng = random.Random(2)
    pairs = []
    for _ in range(200):
        a = b = rng.getrandbits(63)
        for bit in rng.sample(range(63), rng.randint(0, 20)):
            b ^= 1 << bit
        pairs.append((a, b))
    frame = spark.createDataFrame(pairs, "a long, b long")
    equal = F.exists(F.zip_with(_blocks("a", 20), _blocks("b", 20), lambda x, y: x == y), lambda e: e)
    assert frame.where(~equal).count() == 0


def test_fingerprints_move_little_with_one_word(spark):
    words = [f"word{i}" for i in range(60)]
    frame = spark.createDataFrame([(words, words[:-1] + ["x"])], "a array<string>, b array<string>")
    a, b = frame.select(word_simhash(F.col("a")), word_simhash(F.col("b"))).first()
    assert a != 0 and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 12


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that are here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words that are here")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).collect() == []
    assert find_passages(docs, items.limit(0)).collect() == []
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 1, 0, 1.0)]
