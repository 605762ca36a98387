import random

import numpy as np
import xxhash

from hearth.llm.components import connected_components, spanning_links
from hearth.llm.simhash import near_duplicates, near_prints, simhash


def groups_of(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_simhash(text, k):
    words = (text or "").encode().lower().split()
    k = min(k, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one two", "A b C d e", "a b c " * 30, "É é x y\x0bz " * 3]
    for text in texts:
        assert simhash(None if text is None else text.encode(), 3) == plain_simhash(text, 3)


def test_links_between_tiles_match_all_pairs(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints):
        for bits in (1, 2, 3):
            near = p
            for b in rng.sample(range(64), bits):
                near ^= 1 << b
            prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints] + [0]
    links = near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()
    mask = (1 << 64) - 1
    want = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & mask).count("1") <= 2]
    assert groups_of(signed, [(r.a, r.b) for r in links]) == groups_of(signed, want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201)]
    nodes = {n for link in links for n in link}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == groups_of(nodes, links)
    assert len(found) == len(nodes)
    a, b = spanning_links(np.array([5, 6, 1]), np.array([6, 7, 2]))
    assert groups_of(range(8), zip(a, b)) == groups_of(range(8), [(5, 6), (6, 7), (1, 2)])


def test_groups_with_odd_rows_and_clashing_columns(spark):
    body = " ".join(f"word{i}" for i in range(400))
    apart = lambda t: (plain_simhash(body, 3) ^ plain_simhash(t, 3)).bit_count()
    edited = next(t for i in range(200) if apart(t := f"{body} more{i}") in (1, 2))
    rows = [(9, body, 1), (4, body, 2), (4, body, 2), (5, edited, 3), (7, None, 4), (6, "", 5), (None, "x y", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(-1, None), (4, 4), (4, 4), (5, 4), (6, 6), (7, 6), (9, 4)]
    assert near_duplicates(docs.limit(0)).collect() == []
