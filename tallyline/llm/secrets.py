"""Find keys, tokens and passwords in documents with Spark's own functions.

Three patterns find what looks like a secret by its form.  Other candidates
are long strings that mix letters and digits; a window slides over each, and
the Shannon entropy of the characters in it is kept by counts that change by
one character in and one out.  A string whose window is more random than its
character class allows is a secret too, unless an allow-list knows its form.

Paths of URLs and files have as much entropy as keys, but between '/', '-' and
'_' they hold words and numbers, while a key changes between letters, digits
and cases all the time.  So words and numbers are left out of the measure.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources import read_table

# What a secret looks like by its form; assignments need a value of 8 characters.
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
VALUE_CHARACTERS = 8

# A name of a file, such as a font or picture in a URL, is public, however random it is.
FILE_ENDING = r"\.(?i:woff2?|ttf|eot|js|css|json|xml|html?|php|aspx?|png|jpe?g|gif|svg|webp|ico|mp[34]|webm|pdf|zip|gz)\b"
CANDIDATE = (
    r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])(?=[0-9+/=_-]*+[A-Za-z])[A-Za-z0-9+/=_-]{20,}+(?!" + FILE_ENDING + ")"
)
WINDOW = 20
STRETCH = 400  # characters looked at before a string is judged
# Bits of entropy that a window of each character class must reach: hexadecimal,
# digits with letters of one case, and digits with both cases (also base64).
HEX_BITS = 3.0
ONE_CASE_BITS = 3.4
MIXED_BITS = 3.7
# Parts that are no key: UUIDs, words and numbers, also one after the other, words written together.
_ORDINARY_PART = (
    r"(?:(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[A-Z]?[a-z]*+[0-9]*+|[A-Z]++[0-9]*+|[0-9]++(?:[A-Z]?[a-z]*+|[A-Z]++)"
    r"|(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+|[0-9]{3,}+)++|[A-Z]?[a-z]{3,}+[0-9]++[a-z]{3,}+)(?![A-Za-z0-9])"
)
ORDINARY = r"(?<![A-Za-z0-9])" + _ORDINARY_PART
# The folders or names before a key, as in a URL, which are not part of it.
PATH_BEFORE = r"^(?:" + _ORDINARY_PART + r"[/=]+)+"
# Forms that are random but not secret: UUIDs, examples of documentation, content digests with their
# name, public ids in URLs, chemical formulas.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|your[_-]",
    r"^sha(1|256|384|512)[-=]",
    r"(^|[/_-])(list|v|id|vid|pid|gclid|fbclid|utm_[a-z]+)=",
    r"^(-?(C|H|N|O|P|S|F|K|B|I|Cl|Br|Na|Mg|Ca|Fe|Zn|Si|Cu|Li)[0-9]{0,3})+$",
)
MASK = "[secret]"


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each entry of an array, ``merge`` of it and all before it.

    The distance between the entries merged doubles at each step, so an array of n
    entries takes n log n merges, where appending to a result would copy it n times.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(
        F.transform(steps, lambda k: F.pow(F.lit(2.0), k).cast("int")),
        values,
        lambda a, far: F.transform(a, lambda x, i: F.when(i >= far, merge(x, a[F.greatest(i - far, F.lit(0))])).otherwise(x)),
    )


def places(text: Column, pattern: str) -> Column:
    """``(start, end, found)`` of every match of ``pattern``, leftmost first, in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(found))
    ends = running(F.zip_with(found, gaps, lambda f, gap: F.length(f) + gap), lambda x, before: x + before)
    listed = F.zip_with(
        found, ends, lambda f, end: F.struct((end - F.length(f)).alias("start"), end.alias("end"), f.alias("found"))
    )
    empty = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")
    return F.when(text.rlike(pattern), listed).otherwise(empty)


# A window holds up to 20 equal characters, so 12 counts of 5 bits share one long.
_COUNTS, _RADIX = 12, 32


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` (at most 30) ASCII characters in a row."""
    codes = F.transform(F.slice(F.split(string, ""), 1, F.length(string)), F.ascii)
    # c * log2(c) for every count c a window can hold
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    ones = F.array(*[F.lit(_RADIX**i) for i in range(_COUNTS)])

    def count(s: Column, code: Column) -> Column:
        return (F.call_function("div", s["counts"][F.floor(code / _COUNTS).cast("int")], ones[code % _COUNTS]) % _RADIX).cast("int")

    def step(s: Column, i: Column) -> Column:
        new = s["codes"][i]
        old = F.when(i >= window, s["codes"][F.greatest(i - window, F.lit(0))]).otherwise(-1)
        leaving = F.greatest(old, F.lit(0))
        grown = count(s, new)
        shrunk = F.when(old >= 0, count(s, leaving) + (old == new).cast("int")).otherwise(0)
        total = (
            s["total"]
            + weights[grown + 1]
            - weights[grown]
            + F.when(shrunk > 0, weights[F.greatest(shrunk - 1, F.lit(0))] - weights[shrunk]).otherwise(0.0)
        )
        changed = F.transform(
            s["counts"],
            lambda n, w: n
            + F.when(w == F.floor(new / _COUNTS), ones[new % _COUNTS]).otherwise(0)
            - F.when((old >= 0) & (w == F.floor(leaving / _COUNTS)), ones[leaving % _COUNTS]).otherwise(0),
        )
        return F.struct(
            s["codes"].alias("codes"),
            changed.alias("counts"),
            total.alias("total"),
            F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"),
        )

    start = F.struct(
        codes.alias("codes"),
        F.array_repeat(F.lit(0).cast("long"), 128 // _COUNTS + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(window * math.log2(window)).alias("least"),
    )
    steps = F.sequence(F.lit(0), F.length(string) - 1)
    return F.aggregate(steps, start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def irregular_part(string: Column) -> Column:
    """What of ``string`` may be a key: all if ordinary parts make up at most a third, else the rest without them."""
    signs = "[^A-Za-z0-9]"
    rest = F.regexp_replace(F.regexp_replace(string, ORDINARY, ""), signs, "")
    return F.when(3 * F.length(rest) >= 2 * F.length(F.regexp_replace(string, signs, "")), string).otherwise(rest)


def is_random(string: Column) -> Column:
    """Whether a window of ``string`` is as random as a key of its character class."""
    part = irregular_part(string)
    bits = (
        F.when(part.rlike("^[0-9A-Fa-f]+$"), HEX_BITS)
        .when(part.rlike("[a-z]") & part.rlike("[A-Z]"), MIXED_BITS)
        .otherwise(ONE_CASE_BITS)
    )
    # Stretch by stretch, each with the start of the next one, until one is random enough.
    stretches = F.regexp_extract_all(part, F.lit(f"(?=(.{{{WINDOW},{STRETCH + WINDOW}}}))(?:.{{{STRETCH}}}|.+$)"), F.lit(1))
    return F.when(F.length(part) >= WINDOW, F.exists(stretches, lambda s: window_entropy(s) >= bits)).otherwise(False)


def is_secret(found: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate is random and of none of the ``allowed`` forms."""
    known = F.lit(False)
    for form in allowed:
        known = known | found.rlike(form)
    return F.when(~known, is_random(found)).otherwise(False)


def _of_kind(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["found"].alias("found")
        ),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _long_enough(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGN, 2)) >= VALUE_CHARACTERS


def with_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: the secrets found by form, and all, in order of their start."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = F.array_sort(
        F.concat(
            _of_kind(F.filter(places(text, ASSIGN), lambda x: _long_enough(x["found"])), 1, "assign"),
            _of_kind(places(text, ACCESS), 2, "access"),
            _of_kind(places(text, HEX), 3, "hex"),
        )
    )
    # In order of their start, a candidate is apart from the spans found by form if
    # those before it have ended and those after it begin later.
    every = F.array_sort(F.concat("_base", _of_kind(places(text, CANDIDATE), 4, "entropy")))
    ends = running(F.transform("_all", lambda x: F.when(x["order"] < 4, x["end"]).otherwise(-1)), F.greatest)
    starts = F.transform(F.reverse("_all"), lambda x: F.when(x["order"] < 4, x["start"]).otherwise(2**31 - 1))

    def kept(x: Column) -> Column:
        apart = (x["ended"] <= x["start"]) & (x["next"] >= x["end"])
        return (x["order"] < 4) | F.when(apart, is_secret(x["found"], allowed)).otherwise(False)

    def key_only(x: Column) -> Column:
        before = F.when(x["order"] < 4, 0).otherwise(F.length(F.regexp_extract(x["found"], PATH_BEFORE, 0)))
        return F.struct((x["start"] + before).alias("start"), *(x[c].alias(c) for c in ("order", "kind", "end", "found")))

    # The neighbours' ends and starts go into the spans: as columns of their own, Spark would
    # compute them again for every span.
    with_ends = F.zip_with("_all", ends, lambda x, end: x.withField("ended", end))
    with_both = F.zip_with(with_ends, F.reverse(running(starts, F.least)), lambda x, start: x.withField("next", start))
    more = F.transform(F.filter(with_both, kept), key_only)
    found = docs.withColumn("_base", base).withColumn("_all", every)
    return found.withColumn("_spans", F.when(F.size("_all") > F.size("_base"), more).otherwise(F.col("_base"))).drop("_all")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every document.

    One row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans found by form) and ``spans`` (all, with those
    found by entropy), each span as ``kind:start:end`` in characters, by start.

    A null text counts as empty and has none.  Repeated rows each get theirs;
    other columns are ignored.
    """
    rows = with_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))

    def count(kind: str) -> Column:
        return F.size(F.filter("_base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_joined(F.col("_base")), 256).alias("base_sha256"),
        _joined(F.col("_spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; texts without any stay as they are.

    What is left of a string around a secret found by form is judged by itself.
    """

    def masked(pattern: str, replaced: Callable[[Column], Column]) -> Column:
        between = F.split("text", pattern, -1)
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        parts = F.zip_with(between, found, lambda gap, x: F.concat(gap, F.when(x.isNull(), "").otherwise(replaced(x))))
        return F.when(F.col("text").rlike(pattern), F.array_join(parts, "")).otherwise(F.col("text"))

    def without_key(x: Column) -> Column:
        return F.when(is_secret(x), F.concat(F.regexp_extract(x, PATH_BEFORE, 0), F.lit(mask))).otherwise(x)

    whole = F.struct("*").alias("whole")  # so that no column can clash with the text
    found = (
        docs.select(whole, F.col(text_col).cast("string").alias("text"))
        .withColumn("text", masked(ASSIGN, lambda x: F.when(_long_enough(x), F.lit(mask)).otherwise(x)))
        .withColumn("text", masked(ACCESS, lambda x: F.lit(mask)))
        .withColumn("text", masked(HEX, lambda x: F.lit(mask)))
        .withColumn("text", masked(CANDIDATE, without_key))
    )
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col("whole")[c].alias(c) for c in docs.columns))


def query_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return scan_secrets(read_table(spark, root, "documents", ["doc_id", "text"]))
