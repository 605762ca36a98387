import os

from hearth.llm import queries
from hearth.llm.rollups import TokenRollup

ROW = "doc_id long, source string, lang string, tokenizer string, tokens long"


def test_totals_follow_inserts_recounts_deletes_and_retries(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().collect() == []
    first = [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, "b", None, "v1", 7), (1, "a", "en", "v2", 12), (None, None, None, None, 1)]
    assert rollup.commit("one", spark.createDataFrame(first, ROW))
    assert not rollup.commit("one", spark.createDataFrame(first, ROW))
    # a recount that moves document 2 to another source, a delete, and a delete of nothing
    second = [(2, "c", "en", "v1", 6), (3, None, None, "v1", None), (9, "a", "en", "v1", None), (1, "a", "en", "v1", 10)]
    assert rollup.commit("two", spark.createDataFrame(second, ROW))
    # a writer that was cut off leaves no mark, so its entries don't count
    half = rollup.folder + "/batch=three/attempt"
    spark.createDataFrame([(8, "a", "en", "v1", 1, 99)], TokenRollup.SCHEMA).write.parquet(half + "/entries")
    spark.createDataFrame([("a", "en", "v1", 1, 99)], TokenRollup.CHANGES).write.parquet(half + "/changes")
    os.remove(half + "/changes/_SUCCESS")
    got = sorted((tuple(r) for r in rollup.totals().collect()), key=str)
    want = [("a", "en", "v1", 1, 10), ("a", "en", "v2", 1, 12), ("c", "en", "v1", 1, 6), (None, None, None, 1, 1)]
    assert got == sorted(want, key=str)
    assert rollup.commit("three", spark.createDataFrame([(8, "a", "en", "v1", 4)], ROW))
    assert ("a", "en", "v1", 2, 14) in [tuple(r) for r in rollup.totals().collect()]
    # totals come from the changes of each batch, a row for each group
    assert len(rollup.totals().inputFiles()) > 0 and all("/changes/" in f for f in rollup.totals().inputFiles())


def test_rows_without_an_id_count_one_by_one(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    rows = [(None, "a", "en", "v1", 4), (None, "a", "en", "v1", 4), (None, "a", "en", "v1", 3), (1, "a", "en", "v1", 2)]
    rollup.commit("one", spark.createDataFrame(rows, ROW))
    rollup.commit("two", spark.createDataFrame(rows[1:], ROW))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 6, 20)]


def test_token_totals_follow_batches_to_the_exact_counts(spark, tmp_path, monkeypatch):
    texts = [(i if i < 200 else None, f"s{i % 2}", "en", "x" * (i % 9)) for i in range(210)] + [(300, "s0", "en", None)]
    spark.createDataFrame(texts, "doc_id long, source string, lang string, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rollups, new = [], TokenRollup.__init__
    monkeypatch.setattr(TokenRollup, "__init__", lambda self, *a: (new(self, *a), rollups.append(self))[0])
    monkeypatch.setattr(queries, "default_tokenizer", lambda: "/models/v7")
    monkeypatch.setattr(queries, "count_tokens", lambda text, *_: queries.F.coalesce(queries.F.length(text), queries.F.lit(0)))
    got = {tuple(r) for r in queries.token_totals(spark, str(tmp_path)).collect()}
    sizes = {s: [len(t or "") for _, source, _, t in texts if source == s] for s in ("s0", "s1")}
    assert got == {(s, "en", "v7", len(n), sum(n)) for s, n in sizes.items()}
    assert len(rollups[0]._committed()) == 3 and rollups[0].entries().where("sign < 0").count() > 50
