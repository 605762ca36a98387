"""Loads a drop folder of report files into one table of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import stable_path
from hearth.sources.reports import read_reports
from hearth.sources.store import replace_table
from hearth.sources.tables import load


def folder_load(spark: SparkSession, base_dir: str, aside_root: str | None = None) -> DataFrame:
    """Every non-empty cell of the stored CSV, tab-separated and workbook files.

    Files of unknown format and damaged ones go, with the reason, to a table that each run replaces.
    """
    content = F.try_to_binary(F.col("content"), F.lit("base64"))
    found, aside = read_reports(load(spark, base_dir, "stored_files").withColumn("content", content))
    replace_table(aside, aside_root or stable_path(spark, "report_files_set_aside"))
    return found
