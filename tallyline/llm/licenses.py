"""Find short licence notices in documents, also with small edits.

A notice with at most ``k`` edits keeps at least one of ``k + 1`` parts
unchanged.  So each notice is split into that many parts, the parts are looked
up as they are, and only around a part that is there does bounded-error
matching decide, count the edits and tell the span.
"""

from __future__ import annotations

from bisect import bisect
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import plain_words
from tallyline.sources import read_table

# Licence phrases, word by word, and the label of each.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Short notices that may hold small edits, and the label of each.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl",
}
MAX_EDITS = 2
# Words that tell licences apart by two letters; no edits are allowed in them.
VARIANT = regex.compile(rb"(?<= cc )by(?: n[cd]| sa)*+(?= )")


@cache
def _seeds(notice: str, edits: int) -> tuple[tuple[bytes, int], ...]:
    """``edits + 1`` parts of a notice and where each begins."""
    data = notice.encode()
    cuts = [len(data) * i // (edits + 1) for i in range(edits + 2)]
    return tuple((data[a:b], a) for a, b in zip(cuts, cuts[1:]))


@cache
def _matcher(notice: str, edits: int):
    data, about = notice.encode(), b"(?:%s){e<=%d}"
    if m := VARIANT.search(data):
        parts = [about % (regex.escape(part), edits) for part in (data[: m.start()], data[m.end() :])]
        wanted = regex.escape(m[0]).join(parts)
    else:
        wanted = about % (regex.escape(data), edits)
    return regex.compile(rb"(?b)(?<= )%s(?= )" % wanted)


def exact_places(line: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where phrases begin in ``line`` (words with a space around each), and their labels."""
    found = []
    for phrase, label in phrases.items():
        wanted = b" %s " % phrase.encode()
        at = line.find(wanted)
        while at >= 0:
            found.append((at, label))
            at = line.find(wanted, at + 1)
    return found


def fuzzy_places(line: bytes, notices: dict[str, str], edits: int) -> list[tuple[int, int, str, float]]:
    """Start, end, label and likeness of every notice in ``line`` with at most ``edits`` edits."""
    found = set()
    for notice, label in notices.items():
        done = set()
        for seed, before in _seeds(notice, edits):
            at = line.find(seed)
            while at >= 0:
                start = max(0, at - before - edits - 1)
                if start not in done:
                    done.add(start)
                    near = line[start : at - before + len(notice) + edits + 1]
                    m = _matcher(notice, edits).search(near)
                    if m and sum(m.fuzzy_counts) <= edits:
                        like = 1 - sum(m.fuzzy_counts) / len(notice)
                        found.add((len(notice), (start + m.start(), start + m.end(), label, like)))
                at = line.find(seed, at + 1)
    kept = []
    # Of notices that overlap, the longest, as it names the licence most closely, then the likeliest.
    for _, a in sorted(found, key=lambda x: (-x[0], -x[1][3], x[1])):
        i = bisect(kept, a)  # those kept lie apart, so only the neighbours can overlap
        if (not i or kept[i - 1][1] <= a[0]) and (i == len(kept) or a[1] <= kept[i][0]):
            kept.insert(i, a)
    return kept


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """The licence phrases and notices in every document.

    One row per input row: ``doc_id``, ``n_words``, ``n_base`` (places where a
    phrase stands word for word), ``first_word`` and ``last_word`` (the first
    and last such place, in words from 0, else null), ``base_labels``,
    ``labels`` (with those of notices; distinct, sorted, comma-joined),
    ``score`` (1 for a phrase, else the likeness of the best notice, else 0)
    and ``notices`` (each found notice as ``start`` and ``end`` in words,
    ``label`` and ``score``).

    Case and punctuation don't matter.  A null text has no words.  Repeated
    rows each get theirs; other columns are ignored.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))

    def scan(text: bytes | None) -> tuple:
        words = plain_words(text)
        line = b" %s " % b" ".join(words)
        base = exact_places(line, phrases)
        fuzzy = [
            {"start": line.count(b" ", 0, a) - 1, "end": line.count(b" ", 0, b), "label": label, "score": like}
            for a, b, label, like in fuzzy_places(line, notices, max_edits)
        ]
        starts = [line.count(b" ", 0, at) for at in (min(base)[0], max(base)[0])] if base else [None, None]
        own = {label for _, label in base}
        return (
            len(words),
            len(base),
            *starts,
            ",".join(sorted(own)),
            ",".join(sorted(own | {x["label"] for x in fuzzy})),
            1.0 if base else max((x["score"] for x in fuzzy), default=0.0),
            fuzzy,
        )

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), kind]

    def run(batches):
        for batch in batches:
            found = [scan(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, types))],
                names=["doc_id", *names],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, notices array<struct<start: long, end: long, label: string, score: double>>",
    )


def query_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
