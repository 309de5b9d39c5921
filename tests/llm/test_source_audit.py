"""The audit of sources against sums over all terms, with whole numbers."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.source_audit import audit_sources
from tests.conftest import data_root


def plain_audit(docs, min_docs, top):
    counts, present = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        present[lang or ""].update(set(terms))
    out = set()
    for lang in present:
        kept = [t for t, n in present[lang].items() if n >= min_docs]

        def shares(found):
            total = sum(found[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 5) // total for t in kept}

        sources = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, own in sources.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), s) for s, other in sources.items() if s != source]
            terms = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, folder):
    docs = spark.read.parquet(f"{os.path.join(data_root(), folder)}/documents.parquet")
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert {tuple(r) for r in audit_sources(docs).collect()} == plain_audit(rows, 30, 50)


def test_odd_rows(spark):
    rows = [("en", "a", "one two Two three"), ("en", "a", "one two Two three"), ("en", "b", "ONE four"), ("en", None, "one"),
            ("en", "c", None), ("de", "a", ""), ("de", "b", "12 !"), (None, None, "ein Wort " * 20_000), (None, "z", "wort")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, terms int, n int")
    assert {tuple(r) for r in audit_sources(docs, min_docs=2, top_terms=2).collect()} == plain_audit(rows, 2, 2)
    assert audit_sources(docs.limit(0)).collect() == []
