"""Removal of long byte strings that stand in more than one place, by suffix arrays of aligned groups."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.llm.suffixes import suffix_array
from hearth.session import ship_package

#: Window starts handled at once; bounds the memory that a long text takes.
BLOCK = 1 << 18
#: Most contexts that one suffix array takes; larger groups are compared window by window.
GROUP_ROWS = 2000
#: Contexts per Python call, over several groups.
BUCKET_ROWS = 10_000
#: Odd, so that it has an inverse modulo 2^64; its bits are well mixed.
ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    up, down = np.full(count, ODD, np.uint64), np.full(count, pow(ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of `length` bytes, as (hash, anchor, first start, last start).

    A window's anchor is the place in it whose half-length string has the smallest hash, the
    rightmost of equals. So equal windows have equal anchors at equal distances.
    """
    half, found = length // 2, []
    width, mask = length - half + 1, np.uint64((1 << 20) - 1)
    up, down = _powers(BLOCK + length)
    for begin in range(0, len(text) - length + 1, BLOCK):
        part = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - begin), begin)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        count = len(part) - half + 1
        grams = (sums[half:] - sums[:count]) * down[:count]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(ODD)
        keys = (grams & ~mask) | (mask - np.arange(count, dtype=np.uint64))
        # minimum of each window from running minima of blocks, forwards and backwards
        padded = np.concatenate([keys, np.full(-count % width, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = count - width + 1
        spots = (mask - (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & mask)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], spots[1:] != spots[:-1]]))
        last = np.concatenate([first[1:], [starts]]) - 1
        at = spots[first]
        found.append((grams[at].view(np.int64), at + begin, first + begin, last + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def repeated_parts(contexts: list[tuple[int, bytes]], length: int) -> list[list[tuple[int, int]]]:
    """Parts of each context, (bytes before its anchor, bytes), that another context has at the same distance.

    Contexts are cut where any two of them begin or cease to agree, so that each becomes a few
    symbols. In the suffix array of all of them, a suffix's neighbours have its longest match.
    Returns (start, end) from the anchor for matches of at least `length` bytes.
    """
    cuts = {0}
    for side in (sorted({c[before:] for before, c in contexts}), sorted({c[:before][::-1] for before, c in contexts})):
        sign = 1 if cuts == {0} else -1
        cuts |= {sign * len(s) for s in side} | {sign * _shared(a, b) for a, b in zip(side, side[1:])}
    cuts, names, text, spots = sorted(cuts), {}, [], []
    for which, (before, context) in enumerate(contexts):
        edges = [c for c in cuts if -before <= c <= len(context) - before]
        for a, b in zip(edges, edges[1:]):
            text.append(len(contexts) + 1 + names.setdefault((a, context[before + a:before + b]), len(names)))
            spots.append((which, a, b))
        text.append(which + 1)
        spots.append((which, edges[-1], edges[-1]))
    order, parts = suffix_array(text), [[] for _ in contexts]
    reach = [0] * len(text)
    for i, j in zip(order, order[1:]):
        same = 0
        while i + same < len(text) and j + same < len(text) and text[i + same] == text[j + same]:
            same += 1
        if same:
            for k in (i, j):
                reach[k] = max(reach[k], same)
    for i, same in enumerate(reach):
        if same and (end := spots[i + same - 1][2]) - spots[i][1] >= length:
            parts[spots[i][0]].append((spots[i][1], end))
    return parts


def _matches(bucket: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated parts of the contexts of several anchors, one anchor's group at a time."""
    rows = []
    for _, group in bucket.groupby("hash"):
        parts = repeated_parts(list(zip(group["before"], map(bytes, group["bytes"]))), length)
        for doc, version, anchor, found in zip(group["id"], group["version"], group["anchor"], parts):
            rows += [(doc, version, anchor + start, anchor + end) for start, end in found]
    return pd.DataFrame(rows, columns=["id", "version", "start", "end"])


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte that a string of `length` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes; strings don't cross texts, may overlap, and are judged on the input.
    Anchors deal equal strings to one group. Where a whole context (all windows of an anchor)
    recurs, all of it is repeated, and no bytes need to move. Contexts that agree in part, at
    the edges of copied passages, are compared by a suffix array for each group, or, in groups
    over GROUP_ROWS contexts, by counting the hash of each of their windows.

    Returns one row per input row: id, kept (binary), n_bytes, n_removed and n_spans. Null
    texts count as empty. Rows that repeat an id and text are copies of each other like any
    others; null ids are treated like any id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), data.alias("bytes"), F.xxhash64(data).alias("version"))
    id_type = texts.schema["id"].dataType.simpleString()

    def find(batches):
        for batch in batches:
            parts = [anchors(text, length) for text in batch["bytes"]]
            context = [
                xxhash.xxh3_64_intdigest(text[a:b + length])
                for text, (_, _, first, last) in zip(batch["bytes"], parts) for a, b in zip(first.tolist(), last.tolist())
            ]
            hashes, at, first, last = map(np.concatenate, zip(*parts))
            rows = batch[["id", "version"]].loc[batch.index.repeat([len(p[0]) for p in parts])]
            yield rows.assign(
                hash=hashes, anchor=at, before=at - first, span=last - first + length,
                context=np.array(context, np.uint64).view(np.int64),
            )

    schema = f"id {id_type}, version long, hash long, anchor long, before long, span long, context long"
    found = stored(texts.mapInPandas(find, schema), "anchors")
    kind = ["hash", "before", "span", "context"]
    one = F.min(F.struct("id", "version", "anchor")).alias("one")
    classes = found.groupBy(*kind).agg(F.count("*").alias("copies"), one)
    groups = classes.groupBy("hash").agg(F.count("*").alias("contexts"), F.sum("copies").alias("places"))
    classes = stored(classes.join(groups.where("places > 1"), "hash"), "contexts")

    whole = found.join(classes.where("copies > 1").select(*kind), kind)
    start = F.col("anchor") - F.col("before")
    whole = whole.select("id", "version", start.alias("start"), (start + F.col("span")).alias("end"))

    partial = classes.where("contexts > 1").select("hash", "contexts", "copies", "before", "span", "one.*")
    wanted = partial.groupBy("id", "version").agg(F.collect_list(F.struct("hash", "contexts", "copies", "before", "span", "anchor")).alias("c"))
    same = texts["id"].eqNullSafe(wanted["id"]) & (texts["version"] == wanted["version"])
    slices = texts.join(wanted, same).select(texts["id"], texts["version"], "bytes", F.explode("c").alias("c"))
    slices = stored(slices.select("id", "version", "c.*", F.substring(
        "bytes", (F.col("c.anchor") - F.col("c.before") + 1).cast("int"), F.col("c.span").cast("int")
    ).alias("bytes")).dropDuplicates(["id", "version", "anchor", "before"]), "slices")
    buckets = slices.count() // BUCKET_ROWS + 1
    compare = lambda bucket: _matches(bucket, length)
    spans = f"id {id_type}, version long, start long, end long"
    few = slices.where(F.col("contexts") <= GROUP_ROWS).groupBy(F.pmod("hash", F.lit(buckets))).applyInPandas(compare, spans)

    each = slices.where(F.col("contexts") > GROUP_ROWS).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("span") - length)))
    each = each.withColumn("window", F.sha2(F.substring("bytes", F.col("at").cast("int") + 1, F.lit(length)), 256))
    again = each.groupBy("window").count().where("count > 1").select("window")
    start = F.col("anchor") - F.col("before") + F.col("at")
    many = each.join(again, "window").select("id", "version", start.alias("start"), (start + length).alias("end"))

    covered = whole.unionByName(few).unionByName(many).groupBy("id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def without(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(data, spans):
            kept, at, runs = [], 0, 0
            for part in parts if parts is not None else ():
                if part["start"] > at or not runs:
                    kept.append(text[at:part["start"]])
                    runs += 1
                at = max(at, part["end"])
            kept = b"".join([*kept, text[at:]])
            rows.append((kept, len(text) - len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    same = texts["id"].eqNullSafe(covered["id"]) & (texts["version"] == covered["version"])
    left = texts.join(covered, same, "left").select(texts["id"], "bytes", without("bytes", "spans").alias("r"))
    return left.select(F.col("id").alias(id_col), F.octet_length("bytes").cast("long").alias("n_bytes"), "r.*")
