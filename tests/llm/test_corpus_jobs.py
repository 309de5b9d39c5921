"""Every corpus job against a plain Python version over whole small tables, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import html
import os
import re
import zlib
from collections import defaultdict
from math import floor, isfinite

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.html_text import read_page
from tessera.llm.impact_index import top_k
from tessera.llm.token_files import WordEncoder
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


def rows(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_near_duplicates(spark, root):
    sets = {}
    for row in rows(spark, root, "documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(row.text))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and small >= 0.85 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * (small + large - both):
                    low, high = sorted((top(a), top(b)))
                    group[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_groups(spark, root).collect()}
    assert got == {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def test_archived_pages(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in rows(spark, root, "pages")}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    want = {page: (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                   *(("response", None) if first[data] == page else ("revisit", first[data])))
            for page, data in pages.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.archived_pages(spark, root).collect()} == want


def test_benchmark_passages(spark, root):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item in rows(spark, root, "benchmark"):
        found = words(item.text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i:i + 10])].add(str(item.item_id))
    want = {}
    for doc in rows(spark, root, "documents"):
        found, hit, items = words(doc.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(found[i:i + size])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc.doc_id] = (len(found), len(hit), len(items), digest, bool(hit))
    assert any(w[4] for w in want.values())
    assert {r[0]: tuple(r[1:]) for r in jobs.benchmark_passages(spark, root).collect()} == want


def test_source_mix(spark, root):
    docs = rows(spark, root, "documents")
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    total = defaultdict(int)
    for r in docs:
        total[r.source] += size[r.doc_id]
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(total, key=lambda s: (s is None, s)))}
    capped, target = set(), {}
    while True:
        rest = sum(total.values()) - sum(3 * total[s] for s in capped)
        shares = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * total[s] if s in capped else rest * w / shares for s, w in weight.items()}
        above = {s for s in total if target[s] > 3 * total[s]}
        if not above:
            break
        capped |= above
    got = jobs.source_mix(spark, root).collect()
    assert sorted(r.doc_id for r in got) == sorted(size)
    taken, largest = defaultdict(int), defaultdict(int)
    source = {r.doc_id: r.source for r in docs}
    for r in got:
        name = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[name])
        assert r.target == pytest.approx(target[name])
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"]
        taken[name] += r.taken
        largest[name] = max(largest[name], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in total)
    assert sorted(got) == sorted(jobs.source_mix(spark, root).collect())


def test_nearest_vectors(spark, root):
    vectors = {r.vec_id: [floor(1024 * x) for x in r.embedding] for r in rows(spark, root, "embeddings")
               if r.embedding is not None and all(x is not None and isfinite(x) for x in r.embedding)}
    want = []
    for query in (v for v in vectors if v % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], x)), i) for i, x in vectors.items() if i != query)
        want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, root).collect()) == sorted(want)


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0, i / 64]) for i in range(1, 31)]
    vectors = spark.createDataFrame(rows + rows[:1] * 20 + rows[-3:] * 2, "vec_id long, embedding array<double>")
    found = top_k(vectors, vectors.filter("vec_id = 1")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(n, 31 - n) for n in range(1, 11)]


def test_judged_urls(spark, root):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
    pages = rows(spark, root, "pages")
    got = {r.page_id: r for r in jobs.judged_urls(spark, root).collect()}
    assert len(got) == len(pages)
    for page in pages:
        rest = (page.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = lower(host)
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
                and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len) if fits else None
        row = got[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_tokenized_documents(spark, root):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_text())
    start, want = 0, []
    for doc in sorted(rows(spark, root, "documents"), key=lambda r: r.doc_id):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        want.append((doc.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.tokenized_documents(spark, root).collect()) == want


def test_word_encoder():
    texts = ["Ab été, Straße... it's x'll 'tis don't", "a\nb c\n d", "two  spaces", "½ ²x ×y µm ÀÉ!?' Ωmega Жук 中文 ab1 _c d_",
             "", " ", "end<|endoftext|> of", "no\u00a0break", "tab\there", "ǅ ǀ ɏx,", "😀, ok",
             "a\n\n\nb\tc\td", "a  b\u00a0c"]
    tokenizer = Tokenizer.from_str(jobs.tokenizer_text())
    encoder = WordEncoder(jobs.tokenizer_text())
    assert encoder.by_word
    for _ in range(2):  # the second time from memory
        assert [encoder.encode(t).tolist() for t in texts] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_page_texts(spark, root):
    got = {r.page_id: r for r in jobs.page_texts(spark, root).collect()}
    for page in rows(spark, root, "pages"):
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        text = re.sub(r"</?(?:p|h1|br)>", " ", re.sub(r"</?b>", "", re.sub(r"<[^>]*$", "", article)))
        assert got[page.page_id].text == " ".join(html.unescape(text).split())
        assert got[page.page_id].n_chars == len(got[page.page_id].text)


@pytest.mark.parametrize("page", [
    '<body class="page no-sidebar"><div>Text</div></body>', '<article class="post comments-open"><p>Text</p></article>',
    '<main class="with-sidebar">Text</main>', '<div class="has-menu">Text</div>',
    '<body class="social"><div class="cookie-banner">Accept</div><div class="box ad">Buy</div>Text</body>'])
def test_names_of_side_content(page):
    assert read_page(page, lambda digest: False) == "Text"


def test_secret_report(spark, root):
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    fits = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    got = {r.doc_id: r for r in jobs.secret_report(spark, root).collect()}
    for doc in rows(spark, root, "documents"):
        base = sorted((m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items())
                      for m in re.finditer(p, doc.text or "") if fits[kind](m))
        said = [f"{kind}:{start}:{end}" for start, _, end, kind in base]
        row = got[doc.doc_id]
        counts = tuple(sum(b[3] == k for b in base) for k in patterns)
        assert (row.n_assign, row.n_access, row.n_hex) == counts
        assert row.base_sha256 == hashlib.sha256(",".join(said).encode()).hexdigest()
        assert set(said) <= set(row.spans.split(",")) or not said


def test_toxic_documents_on_unseen_texts(spark):
    """Held-out accuracy: the chain is fitted on half of the labels and tried on the other half."""
    root = os.path.join(data_root(), "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    scores = jobs.toxic_scores(docs, labels.filter(half))
    unseen = scores.join(labels.filter(~half).select("doc_id", F.col("toxic").alias("marked")), "doc_id").collect()
    right = sum(r.rejected == (r.marked == 1) for r in unseen)
    assert right / len(unseen) >= 0.95
    assert sum(r.rejected and r.marked == 0 for r in unseen) <= 0.02 * len(unseen)
