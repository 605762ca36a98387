"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import output_path, shared_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else, whatever the locale."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, split at ASCII white space; none for a null or blank text."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared folder and read it back: compact, and safe from lost executors."""
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once: inside a lambda an expression would be repeated per element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash of every run of `size` words; fewer words make one run, none make none."""

    def runs(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - size, F.lit(0))
        run = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)]))
        return F.when(F.size(hashes) > 0, run).otherwise(F.array().cast("array<long>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)
