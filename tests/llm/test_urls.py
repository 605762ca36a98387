from hearth.llm.urls import UrlRule, judge_urls

RULES = [UrlRule("allow", "com"), UrlRule("block", "spam.com", "/en/"), UrlRule("block", "net", "/es/")]
LABEL = "doc_id long, quality int"


def test_stated_rules_by_longest_match(spark):
    cases = [
        ("http://A.Spam.com/en/x?q=1", "a.spam.com", "/en/x", "spam.com/en/", "block"),
        ("http://notspam.com/en/x", "notspam.com", "/en/x", "com/", "allow"),
        ("http://spam.com/EN/x", "spam.com", "/EN/x", "com/", "allow"),
        ("x://b.net/es/#f", "b.net", "/es/", "net/es/", "block"),
        ("x://b.org", "b.org", "", None, "allow"), ("x://b.com", "b.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("a://b?c://d/e", "b", "", None, "allow"), ("http://h\n.com/a\nb", "h\n.com", "/a\nb", "com/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "t") for i, c in enumerate(cases)], "page_id long, url string, tokens string")
    labels = spark.createDataFrame([(1, 0)], LABEL)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, labels, min_support=0.9).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert judge_urls(pages.limit(0), RULES, labels).collect() == []


def test_mined_rules_match_a_direct_search(spark):
    from itertools import combinations

    urls = [f"http://h{i % 7}.net/{'es' if i % 3 else 'de'}/{'buy-pills' if i % 3 else 'news'}/{i}" for i in range(60)]
    urls += [f"http://s{i}.com/{'news' if i % 2 else 'blog'}/{i + 100}" for i in range(40)]
    urls += ["http://x.org/buy-pills/901", "http://x.org/pills/901", "http://x.org/news/901", "http://x.org/es/news"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    quality = {i: int(i % 3 == 0 or i == 1) for i in range(60)} | {i + 100: int(i % 5 > 0) for i in range(40)}
    labels = spark.createDataFrame(list(quality.items()), LABEL)
    rows = judge_urls(pages, RULES, labels, min_support=0.05, min_confidence=0.9).collect()

    def tokens(r):
        path = [w for w in r.path.replace("-", "/").split("/") if w and not w.isdigit()]
        return frozenset([f"host:{p}" for p in r.host.split(".")] + [f"path:{w}" for w in path])

    ids = [(r, int(r.path.split("/")[-1])) for r in rows if r.path.split("/")[-1].isdigit()]
    judged = [(tokens(r), "allow" if quality[i] else "block") for r, i in ids if i in quality]
    found = set()
    for have, _ in judged:
        for size in range(1, len(have) + 1):
            for some in map(frozenset, combinations(have, size)):
                verdicts = [v for t, v in judged if some <= t]
                blocked = verdicts.count("block")
                if blocked >= 0.05 * len(judged) and blocked >= 0.9 * len(verdicts):
                    found.add(some)
    for r in rows:
        if not r.rule:
            assert r.verdict == ("block" if any(rule <= tokens(r) for rule in found) else "allow"), r
    assert {r.verdict for r in rows if not r.rule} == {"allow", "block"}


def test_labels_and_not_stated_rules_teach_the_token_rules(spark):
    urls = [f"http://h.net/es/{i}" for i in range(20)] + [f"http://h.net/en/{i}.html" for i in range(20, 40)]
    urls += [f"http://bad.org/en/{i}/" for i in range(40, 60)] + ["http://h.net/en/99", "http://bad.org/en/99?page=3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(60)], LABEL)
    got = {r.page_id: r.verdict for r in judge_urls(pages, RULES, labels).collect()}
    assert got == {i: "block" if "/es/" in u or "bad" in u else "allow" for i, u in enumerate(urls)}
