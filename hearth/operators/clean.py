"""General cleaning operators: binning and cell patches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut(df: DataFrame, col: str, width: float, out_col: str) -> DataFrame:
    """Right-closed bins (0, w], (w, 2w], ... with edges at multiples of w below int(max + 1);
    0, negatives and values past the last edge get null. The maximum is one aggregate."""
    top = df.agg(F.max(col)).first()[0]
    if top is None:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    last_edge = (math.ceil(int(top + 1) / width) - 1) * width
    c = F.col(col)
    b = F.ceil(c / F.lit(width)).cast("int")
    return df.withColumn(out_col, F.when((c > 0) & (c <= F.lit(last_edge)), b))


def apply_patches(df: DataFrame, patches: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite single cells by key. `patches` has the key, the patched columns and a
    boolean `<col>__set` per column, since null is itself a valid patch value. Unknown
    columns are rejected."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"patches name unknown columns: {unknown}")
    p = patches.select(key, *[F.col(c).alias(f"{c}__patch") for c in columns], *[f"{c}__set" for c in columns])
    out = df.join(p, key, "left")
    return out.withColumns({
        c: F.when(F.coalesce(F.col(f"{c}__set"), F.lit(False)), F.col(f"{c}__patch")).otherwise(F.col(c)) for c in columns
    }).drop(*[f"{c}__patch" for c in columns], *[f"{c}__set" for c in columns])
