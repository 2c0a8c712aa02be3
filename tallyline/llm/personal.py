"""Find personal data by form, and more of it by the words around it.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  They are the seeds, and the words around them are patterns:

* the two words before, or the two after; one word of any kind stands there,
* the two words before with the next word after; any number of words stand
  between them, within one line and sentence.

A pattern around enough seeds is worth a look if at least half of what it
surrounds are seeds.  Whatever else stands in such patterns, a name, a handle or a
customer number, is scored over the graph of patterns and strings for a few
rounds: patterns are trusted by their known strings, strings become known by
their trusted patterns.
"""

from __future__ import annotations

import hashlib
import re
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import checkpoint_root
from tallyline.sources import read_table

ROUNDS = 3
MIN_SEEDS = 3
CONFIDENCE = 0.8
SEED_SHARE = 0.5
# Patterns that a task looks for at a time (24 bytes each); more take further scans.
PATTERN_BLOCK = 1_000_000
SALTS = 16

# A run of characters that can't start a match is passed over as a whole, so
# that the time stays in proportion to the text.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+|\n")
_EDGES = ".,;:!?()[]{}<>'\"*#$%&|"
KINDS = ("email", "ip", "card", "phone", "context")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = "0246813579"
    return sum(int(twice[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the personal data found by form, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


class Context:
    """The words of a text, and keys of what stands around each.

    Line ends count as words, two at each end of the text.  ``before[i]`` is the
    key of the two words before word ``i`` and ``after[i]`` that of word ``i``
    and the next.
    """

    def __init__(self, text: str) -> None:
        self.text = text
        self.words = ["\n", "\n", *_WORD.findall(text.lower()), "\n", "\n"]
        self.size = len(self.words)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, self.size)
        self.breaks = self.hashes == self.hashes[0]
        one, two, three = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
        self.before, self.after = np.zeros((2, self.size), np.uint64)
        self.before[2:] = self.hashes[:-2] * one + self.hashes[1:-1] * two
        self.after[:-1] = self.hashes[:-1] * two + self.hashes[1:] * three

    @cached_property
    def places(self) -> np.ndarray:
        """Start and end of every word in the text."""
        ends = [(len(self.text),) * 2] * 2
        return np.array([(0, 0), (0, 0), *(m.span() for m in _WORD.finditer(self.text)), *ends])

    def words_of(self, start: int, end: int) -> tuple[int, int]:
        """The first word that a span touches, and the first after it."""
        return np.searchsorted(self.places[:, 1], start, "right"), np.searchsorted(self.places[:, 0], end)

    def patterns_of(self, first: int, last: int) -> list[tuple[int, int, int]]:
        """``(pattern, left, right)`` around the words from ``first`` up to ``last``."""
        found = []
        if not self.breaks[first - 1]:
            found.append((self.before[first], 0, 0))
            pair = self.wide(self.before[first : first + 1], self.hashes[last : last + 1])
            found.append((pair[0], self.before[first], self.hashes[last]))
        if not self.breaks[last]:
            found.append((self.after[last], 0, 0))
        return found

    @staticmethod
    def wide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The keys of patterns with words on both sides."""
        return left * np.uint64(0x27D4EB2F165667C5) + right

    def slots(self, patterns: "PatternBlock") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pattern, first word and end of whatever stands in the given patterns."""
        at = np.arange(2, self.size - 2)
        at = at[~self.breaks[at]]
        left, right = at[~self.breaks[at - 1]], at[~self.breaks[at + 1]]
        one = left[_isin(self.before[left], patterns.narrow)]
        two = right[_isin(self.after[right + 1], patterns.narrow)]
        keys, first, last = [self.before[one], self.after[two + 1]], [one, two], [one + 1, two + 1]

        low = np.searchsorted(patterns.left, self.before[left])
        many = np.searchsorted(patterns.left, self.before[left], "right") - low
        if many.any():
            # Each place with each word that may end what stands there: where does that word come next?
            start = np.repeat(left, many)
            nth = np.arange(len(start)) - np.repeat(np.cumsum(many) - many, many)
            ending = patterns.right[np.repeat(low, many) + nth]
            known, number = np.unique(self.hashes, return_inverse=True)
            order = np.sort(number * self.size + np.arange(self.size))
            wanted = np.minimum(np.searchsorted(known, ending), len(known) - 1)
            found = np.searchsorted(order, wanted * self.size + start + 1)
            found = order[np.minimum(found, self.size - 1)]
            end = found % self.size
            # A sentence ends after a word with a full stop, unless it is short, such as "Dr." or "J.".
            stops = np.fromiter((w == "\n" or (w[-1] in ".!?" and len(w) > 3) for w in self.words), bool, self.size)
            sentence = np.cumsum(stops) - stops
            good = (known[wanted] == ending) & (found // self.size == wanted) & (end > start)
            good &= (sentence[start] == sentence[end - 1]) & ~self.breaks[end - 1]
            keys.append(self.wide(self.before[start[good]], ending[good]))
            first.append(start[good])
            last.append(end[good])
        return np.concatenate(keys), np.concatenate(first), np.concatenate(last)

    def other_slots(self, patterns: "PatternBlock") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slots that touch nothing found by form."""
        keys, first, last = self.slots(patterns)
        if len(keys):
            taken = np.zeros(self.size + 1, np.int64)
            for start, _, end in known_spans(self.text):
                a, b = self.words_of(start, end)
                taken[a + 1 : b + 1] = 1
            taken = np.cumsum(taken)
            free = taken[first] == taken[last]
            keys, first, last = keys[free], first[free], last[free]
        return keys, first, last


def _isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class PatternBlock:
    """Patterns to look for, sorted: keys of those on one side, and left and right words of the others."""

    def __init__(self, rows: pa.Table) -> None:
        key, left, right = (rows.column(c).to_numpy().view(np.uint64) for c in ("pattern", "left", "right"))
        one_sided = (left == 0) & (right == 0)
        self.narrow = np.sort(key[one_sided])
        order = np.argsort(left[~one_sided], kind="stable")
        self.left, self.right = left[~one_sided][order], right[~one_sided][order]


def _name(string: str) -> int:
    """A key of a string that ignores case and the kind of white space."""
    return xxhash.xxh64_intdigest(" ".join(string.lower().split()))


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def seeded_patterns(rows: DataFrame) -> DataFrame:
    """``(pattern, left, right, string, mentions)`` of the data found by form."""

    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                known = known_spans(text or "")
                context = Context(text) if known else None
                for start, _, end in known:
                    string = _name(text[start:end])
                    found += [(*p, string) for p in context.patterns_of(*context.words_of(start, end))]
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([_signed(c) for c in columns], names=["pattern", "left", "right", "string"])

    found = rows.select("text").mapInArrow(run, "pattern long, left long, right long, string long")
    return found.groupBy("pattern", "left", "right", "string").agg(F.count(F.lit(1)).alias("mentions"))


def _blocks(patterns: DataFrame, block: int) -> list[PatternBlock]:
    """The patterns in blocks of about ``block``, so that a task's memory is bounded."""
    blocks = -(-patterns.count() // block)
    part = F.pmod(F.xxhash64("pattern"), F.lit(max(blocks, 1)))
    return [PatternBlock(patterns.where(part == i).select("pattern", "left", "right").toArrow()) for i in range(blocks)]


def _count_others(rows: DataFrame, patterns: PatternBlock) -> DataFrame:
    """``(pattern, others)``: how often something else than a seed stands in each pattern."""

    def run(batches):
        for batch in batches:
            found = [Context(text).other_slots(patterns)[0] for text in batch.column("text").to_pylist() if text]
            keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(keys), pa.array(counts, pa.int64())], names=["pattern", "others"])

    return rows.select("text").mapInArrow(run, "pattern long, others long")


def _find_others(rows: DataFrame, patterns: PatternBlock) -> DataFrame:
    """``(doc_id, row_key, pattern, string, start, end, words)`` of what else stands in the patterns."""

    def run(batches):
        for batch in batches:
            at, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                context = Context(text or "")
                for key, first, last in zip(*context.other_slots(patterns)):
                    start, end = int(context.places[first, 0]), int(context.places[last - 1, 1])
                    string = text[start:end].rstrip(_EDGES)
                    end = start + len(string)
                    string = string.lstrip(_EDGES)
                    if string:
                        at.append(row)
                        found.append((key, _name(string), end - len(string), end, last - first))
            pattern, string, start, end, words = zip(*found) if found else [()] * 5
            ids = batch.select(["doc_id", "row_key"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, _signed(pattern), _signed(string), *(pa.array(c, pa.int32()) for c in (start, end, words))],
                names=["doc_id", "row_key", "pattern", "string", "start", "end", "words"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, row_key long, pattern long, string long, start int, end int, words int"
    return rows.mapInArrow(run, columns)


def trusted_links(mentions: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``(pattern, string)`` to trust, from ``(pattern, string, seed)``.

    A pattern is trusted if at least ``confidence`` of the different strings in
    it are known.  Seeds are known; another string is if at least half of its
    patterns were trusted the round before.  So no pattern gains trust from its
    own strings, and a common word isn't taken for a name because it once stands
    where names do.
    """
    # Salted by string, as a common pattern may have a large share of all strings.
    edges = (
        mentions.groupBy("pattern", "string")
        .agg(F.max("seed").alias("seed"))
        .withColumn("salt", F.pmod("string", F.lit(SALTS)).cast("int"))
        .checkpoint()
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    known = edges.withColumn("known", F.col("seed"))
    for _ in range(max(rounds, 1)):
        patterns = known.groupBy("pattern").agg(F.avg(F.col("known").cast("double")).alias("trust"))
        patterns = patterns.where(F.col("trust") >= confidence).select("pattern", F.lit(True).alias("trusted"))
        judged = edges.join(patterns.select("*", salts), ["pattern", "salt"], "left").withColumn(
            "trusted", F.coalesce("trusted", F.lit(False))
        )
        strings = judged.groupBy("string").agg(
            (F.max("seed") | (F.avg(F.col("trusted").cast("double")) >= 0.5)).alias("known")
        )
        known = judged.join(strings, "string").checkpoint()
    return known.where("trusted AND known").select("pattern", "string")


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = ROUNDS,
    min_seeds: int = MIN_SEEDS,
    confidence: float = CONFIDENCE,
    seed_share: float = SEED_SHARE,
    pattern_block: int = PATTERN_BLOCK,
) -> DataFrame:
    """The personal data in every document.

    One row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (of the spans found by form) and ``spans``
    (all, with those of kind ``context``), each as ``kind:start:end`` in
    characters, by start.

    Patterns count from ``min_seeds`` different seeds on, if seeds are at least
    ``seed_share`` of all that stands in them.  What is found by context has any
    length and never touches what is found by form.

    A null text counts as empty and has none.  Repeated rows each get theirs;
    other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(text_col).cast("string").alias("text"),
    )
    counts = [f"n_{kind}" for kind in KINDS[:4]]

    def run(batches):
        for batch in batches:
            found = [known_spans(text or "") for text in batch.column("text").to_pylist()]
            base = [_joined(known) for known in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    *(pa.array([sum(k == i for _, k, _ in known) for known in found], pa.int64()) for i in range(4)),
                    pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                    pa.array(base, pa.string()),
                ],
                names=["doc_id", "row_key", *counts, "base_sha256", "base"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    by_form = rows.mapInArrow(
        run, f"doc_id {id_type}, row_key long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, base string"
    )

    seeds = seeded_patterns(rows).checkpoint()
    patterns = (
        seeds.groupBy("pattern", "left", "right")
        .agg(F.count(F.lit(1)).alias("seeds"), F.sum("mentions").alias("mentions"))
        .where(F.col("seeds") >= min_seeds)
        .checkpoint()
    )
    counted = [_count_others(rows, block) for block in _blocks(patterns, pattern_block)]
    if counted:
        others = reduce(DataFrame.union, counted).groupBy("pattern").agg(F.sum("others").alias("others"))
        share = F.col("mentions") / (F.col("mentions") + F.coalesce("others", F.lit(0)))
        patterns = patterns.join(others, "pattern", "left").where(share >= seed_share).checkpoint()
    found = [_find_others(rows, block) for block in _blocks(patterns, pattern_block)] if counted else []
    if not found:
        return by_form.select("doc_id", *counts, "base_sha256", F.col("base").alias("spans"))

    slots = reduce(DataFrame.union, found).checkpoint()
    evidence = seeds.join(patterns, "pattern", "left_semi").select("pattern", "string", F.lit(True).alias("seed"))
    trusted = trusted_links(evidence.union(slots.select("pattern", "string", F.lit(False))), rounds, confidence)
    # Of several ends for one start, the nearest beyond a single word counts.
    end = F.coalesce(F.min(F.when(F.col("words") > 1, F.col("end"))), F.min("end"))
    before = Window.partitionBy("doc_id", "row_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    more = (
        slots.join(trusted, ["pattern", "string"], "left_semi")
        .groupBy("doc_id", "row_key", "start")
        .agg(end.alias("end"))
        .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
        .where(F.col("end") > F.col("reached"))  # a surname is part of the whole name
        .groupBy(F.col("doc_id").alias("id"), F.col("row_key").alias("key"))
        .agg(F.collect_list(F.struct("start", "end")).alias("more"))
    )
    # The spans found by form are in order already; others never start where they do.
    base = F.transform(
        F.filter(F.split("base", ","), lambda s: s != ""),
        lambda s, i: F.struct(F.split(s, ":")[1].cast("int").alias("start"), i.alias("order"), s.alias("span")),
    )
    context = F.transform(
        "more",
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(0).alias("order"),
            F.concat_ws(":", F.lit(KINDS[4]), x["start"], x["end"]).alias("span"),
        ),
    )
    ordered = F.array_sort(F.concat(base, context))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_join(ordered["span"], ","))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key"))
    return by_form.join(more, same, "left").select("doc_id", *counts, "base_sha256", spans.alias("spans"))


def query_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
