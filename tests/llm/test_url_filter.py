"""Verdicts on pages without a rule: a plain Python version of the tree, and small cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tessera.llm.url_filter import judge_urls


def verdicts(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r.verdict for r in judge_urls(pages, rules).collect()}


def plain_verdicts(urls, rules):
    paths = {u: u.partition("://")[2].partition("/") for u in urls}
    said = {u: next((v for v, p in sorted(rules, key=lambda r: -len(r[1])) if u.partition("://")[2].startswith(p)), None)
            for u in paths}
    parts = {u: [s for s in path.split("/") if s] for u, (_, _, path) in paths.items()}
    seen = defaultdict(Counter)
    for u, (host, _, _) in paths.items():
        for level, segment in enumerate(parts[u]):
            seen[host, level][segment] += 1

    def shown(place, segment):
        rare = {s: n for s, n in seen[place].items() if n < 0.02 * sum(seen[place].values())}
        return "*" if segment in rare and len(rare) >= 0.5 * sum(rare.values()) else segment

    template = {u: (host, tuple(shown((host, i), s) for i, s in enumerate(parts[u]))) for u, (host, _, _) in paths.items()}
    counts = {t: [sum(template[u] == t for u in paths), sum(template[u] == t and said[u] is not None for u in paths),
                  sum(template[u] == t and said[u] == "block" for u in paths)] for t in set(template.values())}
    pool = defaultdict(lambda: [0, 0])

    def band(t):
        _, labels, blocked = counts[t]
        return t[0], t[1][:-1], int((blocked + 1) / (labels + 2) * 4 + 0.5)

    for t, (_, labels, blocked) in counts.items():
        if labels:
            pool[band(t)][0] += labels
            pool[band(t)][1] += blocked

    def judged(t):
        n, labels, _ = counts[t]
        if 2 * labels <= n:
            return "allow"
        labels, blocked = pool[band(t)]
        return "block" if (blocked + 1) / (labels + 2) >= 0.8 else "allow"

    return {u: said[u] or judged(template[u]) for u in paths}


def test_equals_a_plain_tree(spark):
    draw = random.Random(5)
    urls = [f"http://{draw.choice(['a.org', 'b.org'])}/{draw.choice(['x', 'y', 'z'])}/{draw.choice('pq')}{draw.randrange(900)}"
            f"{draw.choice(['', '/', '/end', '/more/deep'])}" for _ in range(600)]
    rules = [("block", f"a.org/x/{c}{n}") for c in "pq" for n in range(1, 9)] + [("allow", "b.org/y/q"), ("block", "b.org/y/")]
    want = plain_verdicts(urls, rules)
    assert "block" in {v for u, v in want.items() if "a.org/x" in u}
    assert verdicts(spark, urls, rules) == want


def test_unlabelled_paths_like_blocked_ones_are_rejected(spark):
    urls = [f"http://a.org/offer/item{n}" for n in range(200)] + [f"http://a.org/news/item{n}" for n in range(200)]
    found = verdicts(spark, urls, [("block", f"a.org/offer/item{n}") for n in range(1, 10)])
    assert found["http://a.org/offer/item0"] == "block" and found["http://a.org/news/item0"] == "allow"


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    rules = [("block", "a.net/es/"), ("block", "a.net/fr/")]
    for size in (1, 3, 40):
        urls = [f"http://a.net/{lang}/{n}" for lang in ("en", "de", "es", "fr") for n in range(size)]
        found = verdicts(spark, urls * 2, rules)
        assert {u for u, v in found.items() if v == "block"} == {u for u in urls if "/es/" in u or "/fr/" in u}


def test_whole_paths_and_pages_without_labels(spark):
    deep = [f"http://a.org/a/b/c/d/{end}" for end in ("good", "bad")]
    found = verdicts(spark, [*deep, "http://other.org/page", "no address", ""], [("block", "a.org/a/b/c/d/bad")])
    assert [u for u, v in found.items() if v == "block"] == [deep[1]]


def test_odd_tables(spark):
    pages = spark.createDataFrame([(None, None, 1, "x"), (1, "http://a.org/" + "a/" * 30000, 2, "y")],
                                  "page_id long, url string, number int, template string")
    assert [r.verdict for r in judge_urls(pages, []).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), [("block", "a.org/")]).count() == 0
