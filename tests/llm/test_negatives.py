import math

import numpy as np
from pyspark.sql import functions as F

from hearth.llm import negatives
from hearth.llm.negatives import hard_negatives, nearest_scored

SCHEMA = "vec_id long, embedding array<float>, label int"


def direct(rows, every):
    """Every anchor against every row, one by one."""
    fit = [
        (i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
        if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for a, u, label in fit:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, other == label) for i, v, other in fit if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:3], 1)}
    return found


def rows_of(seed, count, labels=4, size=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = []
    for i in range(count):
        v = rng.normal(size=size) if i % 3 else centres[i % 6] + rng.normal(size=size) * rng.choice([0, 0.02, 0.3])
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], int(rng.integers(labels))))
    return rows


def test_equals_a_direct_search(spark):
    rows = rows_of(1, 500)
    # ties, odd rows, a short vector, and a lone label
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(12)]
    rows += [(2000, None, 1), (2005, [float("nan")] * 12, 1), (2010, [None] + [0.1] * 11, 2), (None, [0.1] * 12, 1),
             (2015, [0.2] * 12, None), (2020, [0.5, 0.5], 1), (2025, [], 2), (2030, [float("inf")] * 12, 0), (2035, [0.3] * 12, 9)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("score", F.lit("clashes"))
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == direct(rows, 5)


def test_large_components_keep_scores_exact(spark):
    rows = [(i, [x * 1e5 for x in v], y) for i, v, y in rows_of(2, 120, labels=3)]
    rows = [(i, [float(np.float32(x)) for x in v], y) for i, v, y in rows]
    got = {tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 6 == 0).collect()}
    assert got and got == direct(rows, 6)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame(rows_of(3, 20), SCHEMA)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_near_vectors_lean_on_a_scored_one():
    base = np.eye(4) * 1000
    points = np.concatenate([base, base + 10])
    owner, distance = nearest_scored(points.astype(np.int64))
    scored = owner == np.arange(8)
    assert scored.sum() == 4 and (distance[~scored] == 20).all() and not distance[scored].any()
    assert negatives.REACH * 1000 > 20


def test_anchors_are_never_broadcast(spark):
    found = hard_negatives(spark.createDataFrame(rows_of(4, 60), SCHEMA), F.col("vec_id") % 10 == 0)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
