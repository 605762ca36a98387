"""Removal of lines that many documents share, with a levelled store of line hashes."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import ASCII_SPACE, ascii_lower, stored
from hearth.session import output_path
from hearth.sources.store import read_current, replace_table

KEY = ["h1", "h2"]
SCHEMA = "h1 long, h2 long, docs long, keep_id long"


class LineRuns:
    """Sorted runs of line hashes, in levels that are merged when they fill up.

    A run has one row per line: two hashes, the number of documents that hold it and the
    largest id among them. Adding a batch writes one small run and rewrites others only when
    `fan_in` of them have gathered on a level, so a line is rewritten once per level.
    Runs are written to new folders under `root` and never changed. A small table beside them
    names the runs of each level and is replaced in one step after each batch, so a later job
    that opens the same root goes on from the last complete batch. Without a root, the store
    gets a folder of its own.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fan_in: int = 4):
        self.spark, self.fan_in = spark, fan_in
        self.root = (root or output_path(spark, "line-runs")).rstrip("/")
        saved = read_current(spark, f"{self.root}/levels")
        rows = [] if saved is None else saved.orderBy("level", "place").collect()
        self.levels = [[r["run"] for r in rows if r["level"] == depth] for depth in range(rows[-1]["level"] + 1 if rows else 1)]

    def _write(self, lines: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        totals = lines.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("keep_id").alias("keep_id"))
        totals.sortWithinPartitions(*KEY).write.parquet(f"{self.root}/{run}")
        return run

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[f"{self.root}/{run}" for run in runs])

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (h1, h2, docs, keep_id) whose documents are in no earlier batch."""
        self.levels[0].append(self._write(lines))
        for depth, runs in enumerate(self.levels):
            if len(runs) < self.fan_in:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(self._read(runs)))
            self.levels[depth] = []
        rows = [(depth, place, run) for depth, runs in enumerate(self.levels) for place, run in enumerate(runs)]
        named = self.spark.createDataFrame(rows, "level int, place int, run string")
        replace_table(named.coalesce(1), f"{self.root}/levels")

    def not_common(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Lines that fewer than `min_docs` documents of the runs hold: a merge anti-join."""
        return lines.join(self.common(min_docs).hint("merge"), KEY, "left_anti") if any(self.levels) else lines

    def common(self, min_docs: int) -> DataFrame:
        """Lines held by at least `min_docs` documents over all runs."""
        counts = self._read([run for level in self.levels for run in level]).groupBy(*KEY).agg(
            F.sum("docs").alias("docs"), F.max("keep_id").alias("keep_id")
        )
        return counts.where(F.col("docs") >= min_docs)


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (id, version, pos, h1, h2) for each line whose key has at least `min_chars` code points."""
    lines = docs.where("id is not null").select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    key = ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))
    lines = lines.select("id", "version", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
    return lines.select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.crc32(F.col("key").cast("binary")).alias("h2"))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5,
    batches: int = 4,
) -> DataFrame:
    """Drop lines that at least `min_docs` documents hold, except where the largest id holds them.

    Lines end at a newline and compare by their text without outer white space, A-Z
    lower-cased; shorter keys than `min_chars` code points are never dropped. Documents enter
    the store of line hashes in batches of falling ids. A line that is common already was
    first seen under a larger id, so a later batch anti-joins such lines and adds only the rest.

    Returns every input column with the shortened text, and n_lines (before dropping) and
    n_dropped, which replace columns of these names. A null text counts as one empty line and
    becomes empty. Rows with a null id keep all lines and aren't counted. Rows that repeat an
    id count as one document.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn(text_col, data).select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), data.alias("text"), F.xxhash64(data).alias("version")
    )
    places = stored(line_places(keyed, min_chars), "line-places")
    runs = LineRuns(spark)
    bounds = places.approxQuantile("id", [b / batches for b in range(1, batches)], 0.01)
    edges = [None, *sorted(set(bounds), reverse=True), None]
    for above, below in zip(edges, edges[1:]):
        inside = F.lit(True) if above is None else F.col("id") <= above
        inside = inside if below is None else inside & (F.col("id") > below)
        once = places.where(inside).select("id", *KEY).distinct()
        rest = runs.not_common(once, min_docs)
        runs.add(rest.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("id").alias("keep_id")))
    # written first, so that Spark sees both sides' sizes and splits the lines that most documents hold
    common = stored(runs.common(min_docs), "common-lines")
    dropped = (
        places.join(common, KEY).where("id != keep_id")
        .groupBy("id", "version").agg(F.collect_set("pos").alias("gone"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, gone):
            if places is not None and len(places):
                places = set(places)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in places)
            out.append(text)
        return pd.Series(out, dtype=object)

    result = keyed.join(dropped, ["id", "version"], "left")
    lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    result = result.select(
        "doc", without("text", "gone").alias("kept"), lines.cast("long").alias("lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("dropped"),
    )
    added = {text_col: "kept", "n_lines": "lines", "n_dropped": "dropped"}
    old = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    names = [*docs.columns, *[c for c in added if c not in docs.columns]]
    return result.select(*old, *[F.col(v).alias(k) for k, v in added.items()]).select(*names)
