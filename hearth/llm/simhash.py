"""Near-duplicate groups by SimHash, found by exact comparison of fingerprint tiles."""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage
from hearth.llm.components import connected_components, spanning_links
from hearth.session import ship_package

TILE_ROWS = 1024


def simhash(text: bytes | None, words_per_shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """Return (id, print): the SimHash of every row's whole text, as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = [simhash(t, words_per_shingle) for t in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("print"))


def _close(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles whose fingerprints differ in at most `radius` bits."""
    found, step = [], max(1, 65536 // max(1, len(right)))
    for start in range(0, len(left), step):
        differing = np.bitwise_count(left[start:start + step, None] ^ right[None, :])
        i, j = np.nonzero(differing <= radius)
        found.append((left[start + i], right[j]))
    a, b = (np.concatenate(x) for x in zip(*found))
    apart = a != b
    return a[apart], b[apart]


def near_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other.

    A tile holds fingerprints with equal population counts in each 16-bit quarter. Two
    fingerprints within the radius have counts that differ by at most the radius in sum, so
    only tiles that near are compared, each pair with exclusive-or and bit counts. Tiles
    split at about TILE_ROWS rows. Each pair of tiles returns the links of a spanning forest.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * q).bitwiseAND(0xFFFF)) for q in range(4)]
    code = lambda counts: sum((c * 64 ** q for q, c in enumerate(counts)), F.lit(0))
    placed = prints.select("print", code(quarters).alias("tile"))
    # at most 17^4 tiles exist, so this table is small whatever the input
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = cut_lineage(
        placed.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("print"), F.col("parts")).alias("part"))
        .agg(F.collect_list("print").alias("prints"))
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    offsets = sorted({sum(d * 64 ** q for q, d in enumerate(s)) for s in steps})
    near = F.explode(F.array(*[F.lit(o) for o in offsets if o >= 0]))
    left = tiles.select("tile", F.col("part").alias("left_part"), F.col("prints").alias("left"), near.alias("step"))
    left = left.withColumn("other", F.col("tile") + F.col("step")).drop("tile")
    right = tiles.select(F.col("tile").alias("other"), F.col("part").alias("right_part"), F.col("prints").alias("right"))
    pairs = left.join(right, "other").where("step > 0 or left_part <= right_part").select("left", "right")

    def compare(batches):
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                # unsigned, since numpy counts the bits of a negative number's absolute value
                a, b = _close(left.view(np.uint64), right.view(np.uint64), radius)
                if len(a):
                    a, b = spanning_links(a.view(np.int64), b.view(np.int64))
                    yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked within `radius` bits.

    Returns one row per input row: the id, `fingerprint` (16 hex digits) and `component_id`,
    the smallest id reachable over links. A null or blank text has fingerprint zero and is
    linked like any other; repeated rows stay repeated; a null id never names a group unless
    the group has no other. Other columns are ignored.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, words_per_shingle))
    first = cut_lineage(rows.groupBy("print").agg(F.min("id").alias("first")))
    groups = connected_components(near_prints(first.select("print"), radius))
    rooted = first.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
