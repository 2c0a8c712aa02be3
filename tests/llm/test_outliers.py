"""Statistics and robust distances of small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyline.llm import outliers

WORDS = "the of and to in is with that for as on by it at from be this which river stone letter garden".split()


def prose(pick, n):
    words = [pick.choice(WORDS) + pick.choice(["", "er", "ing", "ed", "ly", "s", "ness"]) for _ in range(n)]
    return " ".join(w + "\n" if i % 12 == 11 else w for i, w in enumerate(words))


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    again = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed)


def test_statistics_equal_plain_counting_and_junk_is_far_away(spark):
    pick = random.Random(2)
    texts = [prose(pick, pick.randrange(30, 400)) for _ in range(300)]
    # Deliberately spoiled for the test: signs between all words, and words run together.
    junk = [t.replace(" ", " ### | ") for t in texts[:30]] + [re.sub(r"(\S+) (\S+) (\S+) ", r"\1\2\3", t) for t in texts[30:50]]
    odd = [None, "", " \n", "a b", "é𝒳 日本 x\x1cy", "a a a a a a a a a a a", texts[0] + "\n" + texts[0], prose(pick, 30_000)]
    texts += junk + odd + [texts[9]] * 400  # many copies don't set the norm
    rows = [(i, t, "en" if i % 2 else None, "s", i) for i, t in enumerate(texts)] + [(0, texts[0], None, "s", 0), (None, texts[1], "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ring int")
    got = outliers.judge_documents(docs).collect()
    fixed = sorted((tuple(r)[:7] for r in got), key=repr)
    assert fixed == sorted(((i, *counts_of(t)) for i, t, *_ in rows), key=repr)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in range(300)) and kept[len(texts) - 1] and kept[None]
    assert not any(kept[300 + i] for i in range(50))
    assert not any(kept[350 + i] for i in (0, 1, 2, 3, 5, 6))


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert outliers.judge_documents(docs).count() == 0
    few = spark.createDataFrame([(1, "too short", "en", "s")], docs.schema)
    assert [(r.base_failed, r.distance, r.kept) for r in outliers.judge_documents(few).collect()] == [(True, None, False)]
