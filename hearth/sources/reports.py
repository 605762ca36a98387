"""Small report files of several formats, each with columns of its own, as one long table of cells.

The files are rows of a table: an id, a path and the content. Their formats differ, so no
common schema fits them; every non-empty cell becomes a row with its place and its header.
Files that can't be read are set aside with the reason and never stop the others.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.session import output_path, ship_package
from hearth.sources.files import DELIMITERS, FORMATS, first_sheet_rows

CELLS = "file_id long, row_num int, col_num int, header string, value string, reason string"
CELLS_PER_BATCH = 50_000


def file_format(path: Column) -> Column:
    """Format that the path's last extension stands for; null if there is none or it's unknown."""
    known = F.create_map(*[F.lit(x) for pair in {**FORMATS, "xlsx": "xlsx"}.items() for x in pair])
    return F.when(F.contains(path, F.lit(".")), known[F.substring_index(path, ".", -1)])


def file_rows(content: bytes, kind: str) -> list[list[str | None]]:
    """All rows of a file: the first tab of a workbook, or the records of a delimited file in UTF-8."""
    if kind == "xlsx":
        return first_sheet_rows(content)
    csv.field_size_limit(sys.maxsize)
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    # strict: a quote that never closes is an error and doesn't swallow the rest of the file
    return list(csv.reader(text, delimiter=DELIMITERS[kind], strict=True))


def cells(rows: list[list[str | None]]) -> Iterator[tuple[int, int, str | None, str]]:
    """(row, column, header, value) of non-empty cells below the header row; rows without any aren't counted."""
    headers = rows[0] if rows else []
    number = 0
    for row in rows[1:]:
        found = [(column, value) for column, value in enumerate(row) if value]
        number += bool(found)
        for column, value in found:
            yield number, column + 1, (headers[column] or None) if column < len(headers) else None, value


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["file_id", "row_num", "col_num", "header", "value", "reason"]
    for batch in batches:
        for file_id, kind, content in zip(batch["file_id"], batch["kind"], batch["content"]):
            try:
                found = [(file_id, *cell, None) for cell in cells(file_rows(bytes(content), kind))]
            except Exception as error:  # whatever a damaged file raises is the reason to set it aside
                found = [(file_id, None, None, None, None, f"damaged: {type(error).__name__}: {error}")]
            for start in range(0, len(found), CELLS_PER_BATCH):
                part = pd.DataFrame(found[start:start + CELLS_PER_BATCH], columns=names)
                yield part.astype({"row_num": "Int32", "col_num": "Int32"})


def read_reports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of all readable files, and the files set aside with their reason.

    `files` has file_id, path and content (binary, null if it couldn't be decoded). Cells come with
    the table name, the file's name up to its first dot. Every file is parsed once: the result is
    written into the shared folder, and both tables read it.
    """
    spark = files.sparkSession
    ship_package(spark)
    files = files.withColumn("kind", file_format(F.col("path")))
    readable = F.col("kind").isNotNull() & F.col("content").isNotNull()
    parsed = output_path(spark, "report-cells")
    files.where(readable).select("file_id", "kind", "content").mapInPandas(_parse, CELLS).write.parquet(parsed)
    found = spark.read.schema(CELLS).parquet(parsed)
    names = files.select("file_id", "path")
    reason = F.when(F.col("kind").isNull(), "unknown format").otherwise("damaged: content can't be decoded")
    aside = files.where(~readable).select("file_id", "path", reason.alias("reason")).unionByName(
        names.join(found.where("reason is not null").select("file_id", "reason"), "file_id")
    )
    table_name = F.substring_index(F.substring_index("path", "/", -1), ".", 1).alias("table_name")
    return found.where("reason is null").join(names.select("file_id", table_name), "file_id").select(
        "file_id", "table_name", "row_num", "col_num", "header", "value"
    ), aside
