"""Packing of token sequences by shortest-pack-first over the length histogram."""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hearth.llm.common import cut_lineage
from hearth.llm.tokens import default_tokenizer, encoder
from hearth.session import ship_package

#: Rows per bucket when pieces of one length are numbered.
RANKED = 50_000


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack lengths into patterns, returned as (number of packs, lengths).

    Lengths are placed longest first. Each goes to the shortest pack so far, all packs with
    one pattern at a time. Where it doesn't fit, new packs are opened and filled with as many
    of that length as they hold. The work depends on the distinct lengths, not on how many
    sequences have them.
    """
    packs: dict[tuple[int, ...], int] = defaultdict(int)
    heap: list[tuple[int, tuple[int, ...]]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while heap and not packs.get(heap[0][1]):
                heapq.heappop(heap)
            if heap and heap[0][0] + length <= capacity:
                pattern, copies = heap[0][1], 1
                count = min(left, packs[pattern])
                packs[pattern] -= count
            else:
                pattern, copies = (), min(left, capacity // length)
                count = left // copies
            grown = pattern + (length,) * copies
            if not packs.get(grown):
                heapq.heappush(heap, (sum(grown), grown))
            packs[grown] += count
            left -= count * copies
    return [(n, pattern) for pattern, n in packs.items() if n]


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and cut them into pieces of at most `capacity`.

    Returns (id, start, length, ids_crc32, doc_tokens) per piece.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    last = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = encoder(definition.value).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + last
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [id_type, *[pa.int64()] * 4])], names
            )

    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = to_arrow_type(rows.schema["id"].dataType)
    schema = rows.select("id").schema
    for name in names[1:]:
        schema = schema.add(name, "long")
    return rows.mapInArrow(cut, schema)


def _ranked(pieces: DataFrame, count: int) -> DataFrame:
    """Number the pieces of each length from 0, in buckets, so that no length is one task's work."""
    buckets = count // RANKED + 1
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("length", "bucket").orderBy("id", "start", "ids_crc32")
    rows = rows.withColumn("place", F.row_number().over(inside) - 1)
    return rows.join(offsets, ["length", "bucket"]).withColumn("rank", F.col("place") + F.col("offset")).drop(
        "bucket", "place", "offset"
    )


def pack_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
    end_id: int = 2, capacity: int = 4096,
) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most `capacity` ids.

    A text longer than a sequence is cut at multiples of `capacity`; its last piece and all
    shorter texts are packed by the histogram of their lengths. Only that histogram (at most
    `capacity` rows) and the packing patterns pass through the driver; the patterns' slots
    are joined back to the pieces by length and rank.

    Returns one row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset, where the piece starts in its sequence. Null and blank texts hold the end id
    alone. Repeated rows and rows with null ids are packed like any other.
    """
    pieces = cut_lineage(token_pieces(docs, id_col, text_col, tokenizer or default_tokenizer(), end_id, capacity))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, sequence = [], defaultdict(int), 0
    for count, pattern in pack_histogram(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = docs.sparkSession.createDataFrame(slots, "length long, low long, high long, first long, offset long")
    placed = _ranked(pieces, sum(histogram.values())).join(F.broadcast(table), "length")
    return placed.where("rank >= low and rank < high").select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset",
    )
