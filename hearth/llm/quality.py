"""Text quality from compression: which labelled texts' dictionary shortens a text more."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import ship_package

LEVEL = 3
#: Texts are compressed in blocks of this many bytes: a longer block would mostly
#: learn from itself, and the dictionary's part in it would fade.
BLOCK = 2048


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def size_difference(text: bytes | None, good: bytes, bad: bytes) -> float:
    """Compressed size with the bad dictionary less that with the good one, over their sum."""
    if not text:
        return 0.0
    blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
    with_good, with_bad = (sum(len(_compressor(d).compress(b)) for b in blocks) for d in (good, bad))
    return (with_bad - with_good) / (with_bad + with_good)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve from size difference to the chance of label 1."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, text: bytes | None) -> float:
        difference = size_difference(text, self.good, self.bad) if self.slope else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * difference, -500, 500))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic fit, by damped Newton steps."""
    scale = x.std() or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        gradient = rows.T @ (weight * (y - p)) - ridge * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_class: int = 2000, longest: int = 20_000, dictionary_bytes: int = 65_536,
) -> QualityModel:
    """Fit a model on at most `per_class` labelled texts of each class, of up to `longest` bytes each.

    The texts are those whose ids hash lowest. Every other one builds its class's
    dictionary, the rest calibrate the curve, weighted to the classes' true shares. Labels
    other than 0 and 1 and null texts are left out. With one class, or too little text for
    a dictionary, every score is the share of label 1, smoothed.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    share = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(share.values())
    flat = QualityModel(b"", b"", 0.0, float(np.log((share.get(1, 0) + 1) / (share.get(0, 0) + 1))))
    if len(share) < 2:
        return flat
    order = F.xxhash64("id")
    picked = known.where("label = 0").orderBy(order, "id").limit(per_class).unionByName(
        known.where("label = 1").orderBy(order, "id").limit(per_class)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.where(F.octet_length("text").between(1, longest))
    rows = texts.join(F.broadcast(picked), "id").select("id", "label", "text").toPandas().sort_values(["label", "id"])
    halves = {c: rows[rows["label"] == c]["text"].map(bytes).tolist() for c in (0, 1)}
    try:
        bad, good = (zstandard.train_dictionary(dictionary_bytes, halves[c][::2]).as_bytes() for c in (0, 1))
    except zstandard.ZstdError:
        return flat
    x = [np.array([size_difference(t, good, bad) for t in halves[c][1::2]]) for c in (0, 1)]
    y = np.repeat([0, 1], [len(v) for v in x])
    weight = np.concatenate([np.full(len(x[c]), share[c] / total / len(x[c])) for c in (0, 1)]) * len(y)
    return QualityModel(good, bad, *_logistic(np.concatenate(x), y, weight))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the chance that a text has label 1, from its whole text alone; empty and null texts get the base rate."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    # a null reaches pandas as None or NaN, so it's emptied before
    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
