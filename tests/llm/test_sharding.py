import random
import zlib
from collections import Counter

from hearth.llm.sharding import assign_shards


def test_shards_are_even_complete_and_keep_copies_together(spark):
    rng = random.Random(2)
    texts = [(i, "x" * rng.randint(0, 4000) + str(i % 3000)) for i in range(4000)]
    texts += [(5000 + i, "copied text " * 50) for i in range(600)] + [(None, None), (7, "twice"), (7, "twice"), (8, "")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts], "doc_id long, text string, shard int")
    rows = assign_shards(docs, 8).collect()
    want = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    assert len({r.shard for r in rows if (r.doc_id or 0) >= 5000}) == 1


def test_one_text_held_by_most_rows_is_spread(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(3000)], "doc_id long, text string")
    counts = Counter(r.shard for r in assign_shards(docs, 8).collect())
    assert len(counts) == 8 and max(counts.values()) <= 1.2 * min(counts.values())
    assert assign_shards(docs.limit(0), 8).collect() == []


def test_copies_stay_together_up_to_a_whole_shard(spark):
    rng = random.Random(5)
    texts = [f"{i} " + "y" * rng.randint(0, 900) for i in range(6000)]
    # one text fills nine tenths of a shard, and two thousand texts have three copies each
    texts += [f"{i} thrice" for i in range(2000)] * 3 + ["held by many " * 30] * 1000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, sizes = {}, Counter()
    for r in assign_shards(docs, 8).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert 0.85 < 1000 * 391 / (sum(sizes.values()) / 8) < 1
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
