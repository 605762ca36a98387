"""Hard negatives: rows of other labels that score nearly as high with an anchor as its positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage, stored
from hearth.session import ship_package

#: Anchors that share a spanning tree, and those multiplied with a slab of rows at once.
TREE_ANCHORS = 1024
PRODUCT_ANCHORS = 64
#: Anchors closer to a fully scored one than this part of their norm are bounded by its scores.
REACH = 0.25
_ANY = (-(2**63), 2**63 - 1)


@dataclass
class Slab:
    """Ids, labels and whole-numbered vectors of some rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, scale: float) -> Slab:
        """floor(scale * x) of every component; vectors shorter than others end in zeros."""
        lists = batch["vector"]
        sizes = lists.value_lengths().to_numpy()
        vectors = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
        values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values
        return cls(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors)

    @classmethod
    def read(cls, row: dict) -> Slab:
        ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        return cls(ids, labels, np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), -1))

    def row(self) -> dict:
        top = np.abs(self.vectors).max(initial=0)
        kind = next(k for k in ("int16", "int32", "int64") if top <= np.iinfo(k).max)
        packed = self.vectors.astype(kind).tobytes()
        return {"ids": self.ids.tobytes(), "labels": self.labels.tobytes(), "vectors": packed, "kind": kind}

    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors.astype(np.float64), axis=1)


def nearest_scored(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk the vectors' least spanning tree: who is bounded by whose scores, and at what distance.

    A vector near the scored one that its parent relies on relies on that one too; any other
    is scored itself and stands for its children.
    """
    points = vectors.astype(np.float64)
    squares = (points**2).sum(axis=1)
    owner, distance = np.arange(len(points)), np.zeros(len(points))
    parent, gap = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    outside, node = np.ones(len(points), bool), 0
    for _ in range(len(points)):
        outside[node] = False
        above = owner[parent[node]]
        edge = np.linalg.norm(points[node] - points[above])
        if edge <= REACH * np.sqrt(squares[node]):
            owner[node], distance[node] = above, edge
        gaps = squares + squares[node] - 2 * (points @ points[node])
        closer = outside & (gaps < gap)
        parent[closer], gap[closer] = node, gaps[closer]
        node = int(np.argmin(np.where(outside, gap, np.inf)))
    return owner, distance


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(at) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _may_reach(low: np.ndarray, high: np.ndarray, windows: np.ndarray, count: int) -> np.ndarray:
    """Rows whose bounded scores leave them a chance to be among the first `count` of some window."""
    chance = np.zeros(len(low), bool)
    for bottom, top in windows:
        inside = (high >= bottom) & (low <= top)
        certain = low[(low >= bottom) & (high <= top)]
        if len(certain) >= count:
            inside &= high >= np.partition(certain, -count)[-count]
        chance |= inside
    return chance


def best_in_slab(anchors: Slab, owner: np.ndarray, distance: np.ndarray, windows: np.ndarray, slab: Slab, same_label: bool, count: int):
    """Yield (anchor id, window, scores, ids): the first rows of the slab inside each window of each anchor.

    Scores are exact whole numbers: the product runs in the smallest type that holds any partial sum.
    """
    width = min(anchors.vectors.shape[1], slab.vectors.shape[1])
    norms = slab.norms()
    largest = anchors.norms().max(initial=0) * norms.max(initial=0)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    left, right = anchors.vectors[:, :width].astype(kind), slab.vectors[:, :width].astype(kind)

    def pick(i: int, at: np.ndarray, scores: np.ndarray):
        for w, (bottom, top) in enumerate(windows[i]):
            inside = (scores >= bottom) & (scores <= top)
            if inside.any():
                rows, found = at[inside], scores[inside]
                best = _first(slab.ids[rows], found, count)
                yield anchors.ids[i], w, found[best].astype(np.int64), slab.ids[rows[best]]

    def fitting(i: int, at: np.ndarray) -> np.ndarray:
        return ((slab.labels[at] == anchors.labels[i]) == same_label) & (slab.ids[at] != anchors.ids[i])

    children: dict[int, list[int]] = {}
    for i in np.flatnonzero(owner != np.arange(len(owner))):
        children.setdefault(int(owner[i]), []).append(int(i))
    scored = np.flatnonzero(owner == np.arange(len(owner)))
    for start in range(0, len(scored), PRODUCT_ANCHORS):
        group = scored[start:start + PRODUCT_ANCHORS]
        for i, scores in zip(group.tolist(), left[group] @ right.T):
            at = np.flatnonzero(scores >= windows[i][:, 0].min())
            at = at[fitting(i, at)]
            yield from pick(i, at, scores[at])
            for child in children.get(i, []):
                at = np.flatnonzero(fitting(child, np.arange(len(scores))))
                # one more than the bound, against rounding
                slack = distance[child] * norms[at] + 1
                at = at[_may_reach(scores[at] - slack, scores[at] + slack, windows[child], count)]
                yield from pick(child, at, right[at] @ left[child])


def _best(slabs: DataFrame, anchors: DataFrame, scale: float, same_label: bool, count: int) -> DataFrame:
    """Return (anchor, window, place, id, score): the first `count` rows inside each window of each anchor.

    `anchors` has id, label, vector and windows: lowest and highest score of each, in turn. All
    anchors meet all rows, in blocks: trees of anchors go to every part of the stored slabs.
    """

    def trees(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ANCHORS):
                some = batch.slice(start, TREE_ANCHORS)
                slab = Slab.of(some, scale)
                owner, distance = nearest_scored(slab.vectors)
                windows = some["windows"].flatten().to_numpy()
                row = slab.row() | {"owner": owner.tobytes(), "distance": distance.tobytes(), "windows": windows.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Slab.read(row["tree"])
                owner = np.frombuffer(row["tree"]["owner"], np.int64)
                distance = np.frombuffer(row["tree"]["distance"], np.float64)
                windows = np.frombuffer(row["tree"]["windows"], np.int64).reshape(len(owner), -1, 2)
                found = list(best_in_slab(block, owner, distance, windows, Slab.read(row["slab"]), same_label, count))
                if found:
                    anchor, window, scores, ids = zip(*found)
                    sizes = [len(x) for x in ids]
                    yield pa.RecordBatch.from_pydict({
                        "anchor": np.repeat(np.array(anchor, np.int64), sizes), "window": np.repeat(np.array(window, np.int32), sizes),
                        "id": np.concatenate(ids), "score": np.concatenate(scores),
                    })

    spark = slabs.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, slabs.count()))
    # anchors alike in their strongest components lie together, so that trees have short edges
    alike = [F.expr(f"array_position(vector, array_{side}(vector))") for side in ("max", "min")]
    ranges = max(1, -(-anchors.count() // TREE_ANCHORS))
    packed = anchors.repartitionByRange(ranges, *alike, "id").mapInArrow(
        trees, "ids binary, labels binary, vectors binary, kind string, owner binary, distance binary, windows binary"
    )
    everywhere = packed.select(F.struct("*").alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = slabs.select(F.struct("*").alias("slab"), F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"))
    # a tree's row is far larger than Spark's estimate, so a broadcast of all of them could fill the driver
    met = dealt.repartition(parts, "part").join(everywhere.hint("merge"), "part").select("slab", "tree").mapInArrow(compare, "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95, scale: float = 256.0,
) -> DataFrame:
    """Find rows of other labels that an anchor could mistake for one of its positives.

    Components count as floor(scale * x), so that scores, the inner products, are whole numbers
    and ties certain; higher scores come first, then smaller ids. `anchors` is a condition on the
    input rows. An anchor's positives are the first `positives` other rows of its label; for each,
    the first `negatives` rows of other labels are returned whose score lies between `low_percent`
    and `high_percent` of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part;
    shorter vectors count as ending in zeros. Repeated rows are ranked one by one, but an id is an
    anchor once, by its least label and vector. Labels and ids are whole numbers; other columns are
    ignored. Scores must fit 64 bits.
    """
    ship_package(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), anchors.alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([Slab.of(batch, scale).row()])

    slabs = stored(rows.drop("is_anchor").mapInArrow(pack, "ids binary, labels binary, vectors binary, kind string"), "slabs")
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    chosen = cut_lineage(chosen)
    whole_range = F.array(*[F.lit(x).cast("long") for x in _ANY])
    near = _best(slabs, chosen.withColumn("windows", whole_range), scale, True, positives)
    near = cut_lineage(near.select("anchor", F.col("place").alias("window"), F.col("id").alias("positive"), F.col("score").alias("near")))

    # no share of a negative score lies between its larger and its smaller share
    low = F.when(F.col("near") >= 0, F.expr(f"(near * {low_percent} + 99) div 100")).otherwise(F.lit(_ANY[1]))
    high = F.when(F.col("near") >= 0, F.expr(f"near * {high_percent} div 100")).otherwise(F.lit(_ANY[0]))
    bounds = [F.coalesce(F.max(F.when(F.col("window") == w, x)), F.lit(empty))
              for w in range(1, positives + 1) for x, empty in ((low, _ANY[1]), (high, _ANY[0]))]
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.array(*bounds).alias("windows"))
    far = _best(slabs, chosen.join(windows, "id"), scale, False, negatives)
    far = far.withColumn("window", F.col("window") + 1)
    return far.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
        F.col("id").alias("negative_id"), F.col("near").alias("positive_score"), F.col("score").alias("negative_score"),
    )
