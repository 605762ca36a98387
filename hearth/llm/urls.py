"""URL filtering by stated host and path rules and by token rules mined from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import ascii_lower, cut_lineage


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return host & F.startswith("path", F.lit(self.path))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without '://'."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    empty = lambda c: F.coalesce(c, F.lit(""))
    return ascii_lower(empty(host)), empty(path)


def url_tokens() -> Column:
    """Sorted distinct tokens of a host and path: host labels and words of the path, numbers left out."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(ascii_lower(F.col("path")), r"[/._\-]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda t: ~t.rlike(r"^\w+:\d*$"))))


def document_id() -> Column:
    """Id of the document that a page shows: the number that ends its path; null without one."""
    return F.regexp_extract("path", r"/(\d+)(?:\.[A-Za-z]+)?/?\z", 1).try_cast("long")


def mine_rules(judged: DataFrame, verdict: str, min_support: float, min_confidence: float) -> DataFrame:
    """Token sets that imply `verdict` among judged token sets (tokens, verdict).

    FP-growth finds the frequent sets. A rule stays if it has the confidence and no subset of
    its tokens does as well. Returns (rule_id, tokens, confidence, support).
    """
    outcome = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = judged.select(F.array_append("tokens", outcome).alias("items"))
    rules = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = rules.where(F.element_at("consequent", 1) == f"verdict:{verdict}")
    rules = cut_lineage(rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    # a subset with one token fewer is found by its key, so rules never meet each other in pairs
    known = rules.select(F.array_join("tokens", " ").alias("key"), F.col("confidence").alias("shorter"))
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("left_out")).select(
        "tokens", "confidence", F.array_join(F.array_remove("tokens", F.col("left_out")), " ").alias("key")
    )
    worse = parts.join(known, "key").where("shorter >= confidence").select("tokens").distinct()
    return rules.join(worse, "tokens", "left_anti").withColumn("rule_id", F.xxhash64("tokens"))


def matched(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Token sets (tokens) that hold all tokens of some rule, by an inverted index of the rules.

    Each rule is filed under its rarest token, so common tokens such as a top-level domain
    bring up few rules.
    """
    rarity = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = rules.select("rule_id", "tokens", F.explode("tokens").alias("token")).join(rarity, "token").groupBy(
        "rule_id"
    ).agg(F.min(F.struct("count", "token"))["token"].alias("token"), F.first("tokens").alias("rule"))
    found = sets.select("tokens", F.explode("tokens").alias("token")).join(filed, "token")
    return found.where(F.size(F.array_except("rule", "tokens")) == 0).select("tokens").distinct()


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], labels: DataFrame, id_col: str = "page_id", url_col: str = "url",
    min_support: float = 0.01, min_confidence: float = 0.8,
) -> DataFrame:
    """Judge every URL: by the longest stated rule that fits, else by mined token rules.

    `labels` (doc_id, quality) says which documents are good (1) or bad (0), and a URL names its
    document by the number that ends its path. Token combinations whose labelled pages are bad
    with the given support and confidence block the URLs that no stated rule covers; the others
    are allowed. A document counts once per token set, however often its page is stored.

    Returns one row per input row: id, host, path, rule (null where none fits) and verdict.
    Null URLs and URLs without '://' have an empty host and path and are allowed. Repeated
    rows stay repeated; other columns are ignored.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    rule = F.coalesce(*[F.when(r.fits(), r.name) for r in ranked], F.lit(None).cast("string"))
    stated = F.coalesce(*[F.when(F.col("rule") == r.name, r.verdict) for r in ranked], F.lit(None).cast("string"))
    rows = rows.withColumn("rule", rule).withColumn("stated", stated).withColumn("tokens", url_tokens())

    verdict = F.when(F.col("quality") == 0, "block").otherwise("allow")
    known = labels.where("quality is not null").select("doc_id", verdict.alias("verdict"))
    shown = rows.where("size(tokens) > 0").select(document_id().alias("doc_id"), "tokens").where("doc_id is not null")
    judged = cut_lineage(shown.distinct().join(known, "doc_id").select("tokens", "verdict"))
    mined = mine_rules(judged, "block", min_support, min_confidence)
    open_sets = cut_lineage(rows.where("stated is null and size(tokens) > 0").select("tokens").distinct())
    blocked = matched(open_sets, mined).withColumn("mined", F.lit("block"))
    return rows.join(blocked, "tokens", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("stated", "mined", F.lit("allow")).alias("verdict")
    )
