"""Phrases whose words stand together more often than chance, counted by sorting suffixes."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage, stored
from hearth.session import ship_package

#: Most words of a phrase, and so of a suffix.
DEPTH = 5
WORDS = [f"w{i}" for i in range(1, DEPTH + 1)]
#: Words that a task numbers before it passes their suffixes on.
CHUNK_WORDS = 2_000_000
#: Suffix rows that a task passes on at once.
BATCH_ROWS = 50_000
#: Suffix rows sorted by one task.
TASK_ROWS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: All that ends a piece becomes a full stop, which no word can hold.
_STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


class _Numbers(dict):
    """Numbers keys in the order in which they come, after the one that it starts with."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


@dataclass
class Chunk:
    """Numbered words of some whole documents; 0 stands between pieces."""

    words: list[bytes]
    langs: list[bytes]
    ids: np.ndarray
    lang_ids: np.ndarray

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and of it with its follower, alike in all tasks."""
        words, langs = (np.array([0, *map(xxhash.xxh64_intdigest, names)], np.uint64) for names in (self.words, self.langs))
        word = words[self.ids]
        mix = lambda h: (h ^ (h >> np.uint64(32))) * _MIX
        alone = mix(mix(langs[self.lang_ids]) ^ word)
        return alone, mix(alone ^ np.append(word[1:], np.uint64(0)))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    def start():
        return _Numbers({b".": 0}), _Numbers({None: 0}), array("i"), []

    def chunk() -> Chunk:
        docs = np.array(lengths, np.int64)
        return Chunk(list(words)[1:], list(langs)[1:], np.array(ids, np.int32), np.repeat(docs[:, 0], docs[:, 1]))

    words, langs, ids, lengths = start()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            before = len(ids)
            tokens = text.as_py().lower().translate(_STOPS).replace(b".", b" . ").split()
            ids.extend(map(words.__getitem__, tokens))
            ids.append(0)
            lengths.append((langs[lang.as_py()], len(ids) - before))
            if len(ids) >= CHUNK_WORDS:
                yield chunk()
                words, langs, ids, lengths = start()
    if ids:
        yield chunk()


def _frequent_places(docs: DataFrame, least: int) -> np.ndarray:
    """Packed bits of a hash table in which all words and word pairs found `least` times or more have a place.

    What has no place there is certainly rarer. The table has at least 32 places for each
    frequent word or pair, up to 2^30 (128 MB), beyond which it only lets more rare ones pass.
    """

    def tally(batches):
        for chunk in _chunks(batches):
            real = chunk.ids > 0
            alone, pair = chunk.hashes()
            found, counts = np.unique(np.concatenate([alone[real], pair[real & np.append(real[1:], False)]]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": counts})

    often = cut_lineage(docs.mapInArrow(tally, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    bits = min(30, max(12, (32 * often.count()).bit_length()))

    def pack(batches):
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            for at in np.unique(place >> np.uint64(12)).tolist():
                slices.setdefault(at, np.zeros(4096, bool))[(place[place >> np.uint64(12) == at] & np.uint64(4095)).astype(np.int64)] = True
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(list(slices), pa.int32()), "places": pa.array([np.packbits(s).tobytes() for s in slices.values()], pa.binary()),
        })

    table = np.zeros((1 << (bits - 12), 512), np.uint8)
    for row in often.repartition(F.shiftrightunsigned("hash", 64 - bits + 12)).mapInArrow(pack, "slice int, places binary").collect():
        table[row["slice"]] = np.frombuffer(row["places"], np.uint8)
    return table.ravel()


def _has_place(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has a place in the packed table, which has a power of two of places, taken by the highest bits."""
    place = hashes >> np.uint64(65 - (8 * len(frequent)).bit_length())
    return (frequent[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128).astype(bool)


def _suffixes(chunk: Chunk, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of a chunk with their counts, each cut before a word or pair that is rare.

    Every word starts one suffix, if only an empty one, so the counts of a language add up to its words.
    """
    ids = chunk.ids
    alone, pair = (_has_place(frequent, h) for h in chunk.hashes())
    known = alone & (ids > 0)
    joined = pair & known & np.append(known[1:], False)
    starts = ids > 0
    columns, goes_on = [chunk.lang_ids[starts], np.where(known, ids, 0)[starts]], known
    for depth in range(1, DEPTH):
        goes_on = goes_on & np.append(joined[depth - 1:], np.zeros(depth - 1, bool))
        columns.append(np.where(goes_on, np.append(ids[depth:], np.zeros(depth, ids.dtype)), 0)[starts])
    size = len(chunk.words) + 1
    keys = [columns[i].astype(np.int64) * size + columns[i + 1] for i in (0, 2, 4)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    counts, order = np.diff(np.append(first, len(order))), order[first]
    names = [pa.array([None, *chunk.langs], pa.binary()), *[pa.array([None, *chunk.words], pa.binary())] * DEPTH]
    for at in range(0, len(order), BATCH_ROWS):
        rows = order[at:at + BATCH_ROWS]
        taken = [name.take(pa.array(column[rows])) for name, column in zip(names, columns)]
        yield pa.RecordBatch.from_arrays([*taken, pa.array(counts[at:at + BATCH_ROWS], pa.int64())], ["lang", *WORDS, "n"])


def frequent_prefixes(keys: list[np.ndarray], weight: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of rows: (a row, its leading keys, their weight) of each equal part.

    `keys` are a row's keys from the first to the last, -1 after its end. Parts lighter than
    `least` are abandoned unsorted, except where a neighbouring range may hold more of them: what
    leads the lowest or the highest row is reported whatever its weight.
    """
    stack = [(np.arange(len(weight)), 0, True, True)] if len(weight) else []
    while stack:
        rows, depth, lowest, highest = stack.pop()
        key = keys[depth][rows]
        pivot = key[len(key) // 2]
        less, same, more = rows[key < pivot], rows[key == pivot], rows[key > pivot]
        for part, low, high in ((less, lowest, False), (more, False, highest)):
            if len(part) and (low or high or weight[part].sum() >= least):
                stack.append((part, depth, low, high))
        low, high = lowest and not len(less), highest and not len(more)
        total = int(weight[same].sum())
        if total < least and not (low or high):
            continue
        yield int(same[0]), depth + 1, total
        if depth + 1 < len(keys):
            longer = same[keys[depth + 1][same] >= 0]
            if len(longer):
                stack.append((longer, depth + 1, low and len(longer) == len(same), high))


def _ranked(column: pa.ChunkedArray) -> np.ndarray:
    """Numbers that sort like the values; -1 for null."""
    coded = column.combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order) + 1, np.int64)
    place[order], place[-1] = np.arange(len(order)), -1
    return place[coded.indices.fill_null(len(order)).to_numpy()]


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100) -> DataFrame:
    """Return (lang, phrase, size, n): all phrases of up to five words that occur `least` times or more.

    The row of size 0 holds all words of a language. Suffixes are dealt to tasks by range, so
    those that start alike lie together and one very common start is still split.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).cast("binary").alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_places(docs, least))

    def cut(batches):
        for chunk in _chunks(batches):
            yield from _suffixes(chunk, shared.value)

    def sort(batches):
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        columns = ["lang", *WORDS]
        found = list(frequent_prefixes([_ranked(rows[c]) for c in columns], rows["n"].to_numpy(), least))
        index, size, total = (list(x) for x in zip(*found)) if found else ([], [], [])
        named = rows.select(columns).take(pa.array(index, pa.int64())).to_pydict()
        phrases = [b" ".join(named[w][i] for w in WORDS[:s - 1]) for i, s in enumerate(size)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(named["lang"], pa.binary()), pa.array(phrases, pa.binary()),
             pa.array([s - 1 for s in size], pa.int32()), pa.array(total, pa.int64())],
            ["lang", "phrase", "size", "n"],
        )

    words = ", ".join(f"{w} binary" for w in WORDS)
    suffixes = stored(docs.mapInArrow(cut, f"lang binary, {words}, n long"), "suffixes")
    tasks = max(1, -(-suffixes.count() // TASK_ROWS))
    parts = suffixes.repartitionByRange(tasks, "lang", *WORDS).mapInArrow(sort, "lang binary, phrase binary, size int, n long")
    # the ends of a range were counted in part, so their counts are added up
    whole = parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))
    return whole.select(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"), "size", "n")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, top: int = 2000, absorbed_percent: int = 100,
) -> DataFrame:
    """Rank the phrases of two to five words of each language by how far they exceed chance.

    Texts are lower-cased (A-Z), cut into pieces at `.,;:!?` and line ends, and into words at
    spaces and tabs. A phrase found `a` times scores floor(1000 * a * n / (l * r)) where its
    parts occur l and r times among n words, at the cut where that is lowest (the first of equal
    ones). Phrases inside a longer one that has `absorbed_percent` of their count are left out.
    Returns the first `top` of each language: lang, rank, phrase, a, l, r, n, score.

    Null texts are empty, a null language is `und`, repeated rows count again, ids and other
    columns are ignored, and an empty table gives no rows.
    """
    # written, so that Spark knows how small it is and can broadcast it where it is
    counts = stored(phrase_counts(docs, lang_col, text_col, least), "phrases")
    part = lambda words, start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part("words", F.lit(1), F.col("k")).alias("first"),
        part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    known = lambda phrase, n: counts.where("size > 0").select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    totals = counts.where("size = 0").select("lang", "n")
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # decimals of 38 digits, since the products pass 64 bits
    scored = scored.withColumn("score", F.expr(
        "(cast(a as decimal(20)) * cast(n as decimal(20)) * 1000) div (cast(l as decimal(20)) * cast(r as decimal(20)))"
    ))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("at"))
    within = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    within = within.select("lang", "a", "m", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("start"))
    longer = within.groupBy("lang", part("words", F.col("start"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent)
    ).select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
