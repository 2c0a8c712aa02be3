"""Word use by source against plain counting on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tallyline.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected_rows(rows, min_documents, top):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = terms_of(text)
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_documents]
        sources = {s: c for (la, s), c in groups.items() if la == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum(sources.values(), Counter()))
        share = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(u, sum(abs(share[s][t] - share[u][t]) for t in kept)) for u in sources if u != s]
            more = [(t, share[s][t] - usual[t]) for t in kept if sources[s][t] and share[s][t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", more, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:limit])]
    return out


def made_up(count=300):
    pick = random.Random(6)
    words = ["a", "Bc", "straße", "eightlet", "ninechars", "sixteencharslong", "seventeencharsxxx", "日本語の長い文です", "é" * 40]
    words += ["x" * n for n in range(1, 70)]
    rows = []
    for i in range(count):
        text = " 1".join(pick.choice(words[: 10 + i % 60]) for _ in range(pick.randrange(40)))
        rows.append((i, text, pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "ß", None])))
    return rows + [(1, None, "en", "s9"), (2, "", "xx", "s1"), (3, "rare", "xx", "s2"), rows[0], rows[0]]


def test_divergence_equals_plain_counting(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n int")
    expected = sorted(expected_rows(rows, 5, 4))
    assert sorted(map(tuple, divergence.source_divergence(docs, min_documents=5, top_terms=4).collect())) == expected
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 20)  # so that a language is compared in many blocks
    monkeypatch.setattr(divergence, "SLICE_BYTES", 500)
    assert sorted(map(tuple, divergence.source_divergence(docs, min_documents=5, top_terms=4).collect())) == expected


def test_terms_of_every_length_are_counted():
    texts = [r[1] or "" for r in made_up(80)]
    groups = np.arange(len(texts)) % 3
    count, docs = Counter(), Counter()
    for text, group in zip(texts, groups):
        terms = terms_of(text)
        count.update((group, t) for t in terms)
        docs.update((group, t) for t in set(terms))
    found = {}
    for parts in divergence.count_terms([t.encode() for t in texts], groups):
        for group, first, second, rest, n, spans in zip(*parts):
            term = (b"".join(int(x).to_bytes(8) for x in (first, second)) + rest).rstrip(b"\0").decode()
            assert (group, term) not in found
            found[group, term] = (n, spans)
    assert found == {key: (count[key], docs[key]) for key in count}
    assert list(divergence.count_terms([], np.array([], int))) == []
    assert list(divergence.count_terms([b"", b"12"], np.array([0, 1]))) == []


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    rows = [(n, 10**13 + 7, 1000) for n in (0, 1, 4 * 10**9, 5 * 10**9, 10**13)]
    got = spark.createDataFrame(rows, "n long, total long, terms long").select(divergence._share("n", "total"))
    assert [r[0] for r in got.collect()] == [1 + 10**9 * (n + 5) // (total + 5 * terms) for n, total, terms in rows]
