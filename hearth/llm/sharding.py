"""Even shards from sampled splitters over a content key."""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage

#: Ranges aim at this size, until there are MOST_RANGES of them; from then on they grow with the
#: input, so that what the driver holds, a few rows and sampled keys a range, stays bounded.
#: Ranking a range needs ids and sizes alone, not texts.
RANGE_BYTES = 64 << 20
MOST_RANGES = 65_536
#: Fewest ranges per shard; more ranges make the shards' sizes more equal.
RANGES_PER_SHARD = 64
#: Expected sampled keys per range.
SAMPLE = 32


def _quantile_bounds(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Upper bounds of `ranges` key ranges of about equal size, from a size-weighted key sample.

    A row enters with a chance in proportion to its size; the draw depends on its values
    alone, so a repeated task draws the same rows. About SAMPLE keys a range reach the driver.
    """
    chance = F.col("size") * (ranges * SAMPLE / max(total, 1))
    draw = F.pmod(F.xxhash64("key", "id", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keys = np.sort(rows.where(draw < chance).select("key").toPandas()["key"].to_numpy(np.int64))
    if not len(keys):
        return keys
    return np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges])


def _range_of(bounds: np.ndarray) -> Column:
    @F.pandas_udf("long")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64)))

    return find("key")


def _subdivide(rows: DataFrame, mean: float) -> DataFrame:
    """Number the parts of each range by text: one, or as many as its size is times the mean."""
    size = F.sum("size")
    # one row per range, so bounded by the range size and never by the number of rows
    parts = rows.groupBy("range").agg(F.when(size > 2 * mean, F.ceil(size / mean)).otherwise(1).alias("parts"))
    return rows.join(F.broadcast(parts), "range").withColumn("sub", F.pmod(F.xxhash64("key", F.lit("sub")), "parts"))


def _deal(groups: list[list[tuple]], shards: int) -> list[tuple]:
    """Shard of every piece (range, sub, piece, bytes, rows), and the rows that come before it there.

    Groups of several pieces go first, largest first, each whole into the fullest shard with room
    for it. The pieces of groups that fit nowhere, and all others, then go to the emptiest shard.
    """
    size = lambda group: sum(piece[3] for piece in group)
    room = sum(map(size, groups)) / shards
    filled, before, home = [(0, s) for s in range(shards)], [0] * shards, []

    def place(group: list[tuple], at: int) -> None:
        load, shard = filled.pop(at)
        for *piece, _, rows in group:
            home.append((*piece, shard, before[shard]))
            before[shard] += rows
        insort(filled, (load + size(group), shard))

    single = [g for g in groups if len(g) == 1]
    for group in sorted((g for g in groups if len(g) > 1), key=lambda g: (-size(g), g)):
        fits = bisect_right(filled, (room - size(group), shards))
        if fits:
            place(group, fits - 1)
        else:
            single += [[piece] for piece in group]
    for group in sorted(single, key=lambda g: (-size(g), g)):
        place(group, 0)
    return home


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal rows into shards of nearly equal bytes, equal texts side by side.

    Size is the text's UTF-8 bytes (null: none) plus one. Rows are ordered by a hash of the
    text, cut into many ranges at quantiles of a size-weighted key sample, and every range's
    true size is then counted. A range over twice the mean size is subdivided by text. A text
    whose copies alone are that large is a range of its own, in pieces by id. Copies of one text
    stay in one shard; only where no shard has room for all of them are the pieces spread.

    Returns one row per input row: id, size, text_crc32, shard and slot, the row's place in
    its shard, counted from 0 without gaps. Null and empty texts differ in neither size nor
    checksum; null ids and repeated rows are dealt like any other. Other columns are ignored.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("crc"), F.xxhash64(data).alias("key"),
    ))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, min(MOST_RANGES, -(-total // RANGE_BYTES)))
    mean = total / ranges
    # each holds twice a range's size, so they are fewer than half the ranges
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * mean)
    large = large.select("key", F.ceil(F.col("bytes") / mean).alias("pieces"))
    span = F.when(F.col("pieces").isNull(), _range_of(_quantile_bounds(rows, total, ranges))).otherwise(F.col("key"))
    piece = F.coalesce(F.pmod(F.xxhash64("key", "id", F.lit("piece")), "pieces"), F.lit(0))
    placed = rows.join(F.broadcast(large), "key", "left").withColumn("range", span).withColumn("piece", piece)
    placed = cut_lineage(_subdivide(placed, mean))
    pieces = placed.groupBy("range", "sub", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))

    groups: dict[tuple, list] = {}
    for r in pieces.collect():
        groups.setdefault((r["range"], r["sub"]), []).append(tuple(r))
    home = _deal([sorted(g) for g in groups.values()], shards)
    homes = docs.sparkSession.createDataFrame(home, "range long, sub long, piece long, shard int, before long")
    place = Window.partitionBy("range", "sub", "piece").orderBy("id", "crc")
    return (
        placed.join(F.broadcast(homes), ["range", "sub", "piece"])
        .withColumn("slot", F.col("before") + F.row_number().over(place) - 1)
        .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
    )
