"""Text column functions: tokenising, vocabulary lookup, padding and keyword search."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Punctuation treated as word separators, plus tab and newline; apostrophes stay.
FILTER_CHARS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"
FILTER_CLASS = "[" + "".join("\\" + c if c in "[]\\^-" else c for c in FILTER_CHARS) + "]"

# The same separators with every digit added, for listing descriptions.
FILTER_CLASS_WITH_DIGITS = FILTER_CLASS[:-1] + "0-9]"


def tokens(text: Column, char_class: str = FILTER_CLASS) -> Column:
    """Lower-case, turn separator characters into spaces, split on spaces, drop empties."""
    spaced = F.regexp_replace(F.lower(text), char_class, " ")
    return F.filter(F.split(spaced, " "), lambda t: t != "")


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def lookup_ids(toks: Column, vocabulary: DataFrame, slots: int = 8192) -> Column:
    """Ids of the tokens found in a vocabulary of (word, index), in their order; others are dropped.

    The vocabulary, of a few thousand words, becomes a constant hash table in the plan: each
    token looks into the one slot where its word could stand, so nothing is shuffled.
    """
    slot = lambda word: F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")
    table: list[list[dict]] = [[] for _ in range(slots)]
    for row in vocabulary.select("word", "index", slot(F.col("word")).alias("slot")).collect():
        table[row["slot"]].append({"w": row["word"], "i": row["index"]})
    constant = F.from_json(F.lit(json.dumps(table)), "array<array<struct<w:string,i:int>>>")
    found = F.transform(toks, lambda t: F.get(F.filter(F.get(constant, slot(t)), lambda e: e["w"] == t), F.lit(0))["i"])
    return F.filter(found, lambda i: i.isNotNull())


def pad_tail(ids: Column, length: int) -> Column:
    """Keep the last `length` ids, then pad with zeros at the end to exactly `length`."""
    n = F.size(ids)
    kept = F.when(n > length, F.slice(ids, n - length + 1, length)).otherwise(ids)
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(length) - F.size(kept)))
    return F.concat(kept, pad)


def _self_overlaps(key: str) -> bool:
    return any(key[:i] == key[-i:] for i in range(1, len(key)))


def occurrences(lowered: Column, key: str) -> Column:
    """0-based start of every occurrence of `key` (overlapping ones included).

    A key that cannot overlap itself is found by one split on the literal key, whose
    piece lengths give the positions; other keys are checked at every position.
    """
    k = len(key)
    if k and not _self_overlaps(key):
        import re

        pieces = F.split(lowered, re.escape(key))
        lens = F.transform(pieces, lambda p: F.length(p))
        ends = F.aggregate(
            lens, F.array().cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(-k)) + F.lit(k) + x)),
        )
        return F.coalesce(F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))), F.array().cast("array<int>"))
    n = F.length(lowered)
    positions = F.sequence(F.lit(0), F.greatest(n - k, F.lit(0)))
    found = F.filter(positions, lambda i: F.substring(lowered, i + 1, k) == F.lit(key))
    return F.when(n >= k, found).otherwise(F.array().cast("array<int>"))


def keyword_context(text: Column, keys: list[str], n: int = 50, prox: int = 25, sep: str = "...") -> Column:
    """Snippets of +-n characters around keyword hits, in key then position order; a hit
    closer than `prox` to any hit already accepted is skipped (greedy, via aggregate)."""
    lowered = F.lower(text)
    hits = F.concat(*[occurrences(lowered, k) for k in keys]) if keys else F.array().cast("array<int>")
    accepted = F.aggregate(
        hits,
        F.array().cast("array<int>"),
        lambda acc, i: F.when(F.forall(acc, lambda j: F.abs(i - j) >= prox), F.concat(acc, F.array(i))).otherwise(acc),
    )
    length = F.length(text)

    def snippet(i):
        start = F.greatest(i - n, F.lit(0))
        stop = F.least(length - 1, i + n)
        return F.substring(text, start + 1, stop - start + 1)

    return F.coalesce(F.array_join(F.transform(accepted, snippet), sep), F.lit(""))


def keyword_sentences(text: Column, keys: list[str], n: int = 1, sep: str = "|~*~|") -> Column:
    """Full-stop-delimited pieces holding keyword hits (with n-1 pieces each side),
    each emitted once in first-hit order."""
    pieces = F.split(text, "(?<=\\.)")
    pieces = F.filter(pieces, lambda p, idx: (p != "") | (idx < F.size(pieces) - 1))
    lens = F.transform(pieces, lambda p: F.length(p))
    starts = F.transform(lens, lambda _, idx: F.aggregate(F.slice(lens, 1, idx), F.lit(0), lambda a, b: a + b))
    lowered = F.lower(text)
    hits = F.concat(*[occurrences(lowered, k) for k in keys]) if keys else F.array().cast("array<int>")
    idx = F.array_distinct(F.transform(hits, lambda i: F.size(F.filter(starts, lambda s: s <= i)) - 1))

    def around(k):
        first = F.greatest(k - (n - 1), F.lit(0))
        last = F.least(k + (n - 1), F.size(pieces) - 1)
        return F.array_join(F.slice(pieces, first + 1, last - first + 1), "")

    return F.coalesce(F.array_join(F.transform(idx, around), sep), F.lit(""))
