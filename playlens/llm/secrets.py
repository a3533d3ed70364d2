"""Secrets in texts: three plain patterns, and strings whose characters look random.

The plain patterns are an assigned password or token, an access key id, and a long run of lower-case hex
digits. What they miss is found by entropy. A candidate is an unbroken string of a character class; a window
slides over it, and the Shannon entropy of the window's characters tells random strings from words. Moving the
window by one character changes the counts of two characters only, so the entropy is kept up to date from those
two. Placeholders, identifiers and whatever else an allow-list names are suppressed.

Everything is an expression on the text's own row: no shuffle, whatever the texts hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A keyword, an assignment sign and a value; the value is group 2.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = 8

#: Patterns that are secrets wherever they match.
PLAIN = (("access", r"AKIA[A-Z0-9]{12,}"), ("hex", r"[0-9a-f]{32,}"))


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the entropy in bits a character from which they count as random."""

    kind: str
    alphabet: str  # as within the brackets of a pattern
    window: int
    entropy: float
    #: Every string must match all of these, as words and plain numbers don't.
    must_have: tuple[str, ...]


#: Hex digits reach 4 bits at most, letters and digits 6; a window of random ones stays a little below.
CLASSES = (
    CharacterClass("hex_entropy", "0-9A-Fa-f", 20, 2.9, (r"[A-Fa-f]", r"[0-9]")),
    CharacterClass("mixed_entropy", "0-9A-Za-z+/_-", 20, 3.7, (r"[a-z]", r"[A-Z]", r"[0-9]")),
)

#: Values that only look like secrets: placeholders, UUIDs, paths of words, alphabets written out.
ALLOWED = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^/?([A-Za-z]+|[0-9]+)([/_-]([A-Za-z]+|[0-9]+))+/?$",
    r"(?i)abcdefgh|01234567",
)

BLOCK = 256


def running_sums(values: Column) -> Column:
    """Each value's sum with all before it; in blocks, as growing one long array would take quadratic time."""
    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(part, start, lambda s, v: F.struct(
            (s["total"] + v).alias("total"), F.array_append(s["sums"], s["total"] + v).alias("sums")))

    count = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count), lambda b: sums(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
    before = sums(F.transform(blocks, lambda b: b["total"]))["sums"]
    return F.flatten(F.transform(blocks, lambda b, i: F.transform(
        b["sums"], lambda v: v + F.when(i > 0, F.get(before, i - 1)).otherwise(0))))


def matches(df: DataFrame, text: str, pattern: str, name: str, group: int = 0) -> DataFrame:
    """Adds ``name``: the pattern's matches from left to right, as ``(start, end, value)`` in characters.

    Each must have a character. ``value`` is the match's ``group``. Texts without a match get null, after a single search.
    """
    regex, has = F.lit(pattern), F.col(text).rlike(pattern)
    found = df.withColumns({"_found": F.when(has, F.regexp_extract_all(text, regex, F.lit(0))),
                            "_value": F.when(has, F.regexp_extract_all(text, regex, F.lit(group)))})
    # What lies between the matches gives their positions.
    between = F.when(F.col("_found").isNotNull(), F.split(text, pattern, -1))
    lengths = F.zip_with(between, F.col("_found"), lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    found = found.withColumn("_lengths", lengths).withColumn("_ends", running_sums(F.col("_lengths")))
    spans = F.transform("_found", lambda match, i: F.struct(
        (F.get("_ends", i) - F.length(match)).alias("start"), F.get("_ends", i).alias("end"), F.get("_value", i).alias("value")))
    return found.withColumn(name, spans).drop("_found", "_value", "_lengths", "_ends")


def top_entropy(chars: Column, window: int) -> Column:
    """The highest entropy of ``window`` neighbouring characters; an array of fewer has none below ``window``.

    With counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. The sum is kept in whole
    billionths, so that long strings gather no rounding errors.
    """
    def term(c: int) -> float:
        return c * math.log2(c) if c else 0.0

    # What the sum gains when a character's count rises to 1, 2, ...
    gains = F.array(*[F.lit(round(1e9 * (term(c) - term(c - 1)))).cast("long") for c in range(1, window + 1)])

    def gain(at: Column, first: Column) -> Column:
        """The gain of the character at ``at``, by its count in the window that begins at ``first``."""
        char = F.get(chars, at - 1)
        inside = F.slice(chars, F.greatest(first, F.lit(1)), F.least(first + window - 1, F.lit(window)))
        return F.get(gains, F.size(F.filter(inside, lambda c: c == char)) - 1)

    def slide(state: Column, i: Column) -> Column:
        # Up to here the window began at i - window. That character leaves, and the one at i enters.
        left = F.when(i > window, gain(i - window, i - window)).otherwise(F.lit(0).cast("long"))
        total = state["total"] - left + gain(i, i - window + 1)
        least = F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(None).cast("long").alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, slide,
                       lambda state: math.log2(window) - state["least"] / (1e9 * window))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets",
                 classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Adds ``name``: the secrets of each text as ``(start, end, kind)``, by start and then in the order of kinds.

    Positions count characters from 0, and ``end`` is the first one after the secret. Kinds are ``assign``,
    ``access``, ``hex`` and those of ``classes``. Matches of one kind don't overlap; those of ``classes`` are left out where
    an earlier kind has matched, and where the string matches one of ``allowed``. Null and empty texts have no
    secrets. Rows are independent of each other, so repeated ones get equal results. Other columns are kept, but one
    called ``name`` is replaced.
    """
    span = "array<struct<start:int,end:int,kind:string>>"

    def spans(column: Column, kind: str) -> Column:
        made = F.transform(column, lambda m: F.struct(m["start"], m["end"], F.lit(kind).alias("kind")))
        return F.coalesce(made, F.array().cast(span))

    # The table's columns wait in a struct, so that their names can't clash with those of the steps.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != name]).alias("_row"), F.col(text).alias("_text"))
    rows = matches(rows, "_text", ASSIGNED, "_matches", group=2)
    long_enough = F.filter("_matches", lambda m: F.length(m["value"]) >= ASSIGNED_VALUE)
    rows = rows.withColumn("_spans", spans(long_enough, "assign"))
    for kind, pattern in PLAIN:
        rows = matches(rows, "_text", pattern, "_matches")
        rows = rows.withColumn("_spans", F.concat("_spans", spans(F.col("_matches"), kind)))
    for each in classes:
        rows = matches(rows, "_text", f"[{each.alphabet}]{{{each.window},}}", "_matches")

        def plausible(m: Column) -> Column:
            apart = ~F.exists("_spans", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
            has = [m["value"].rlike(p) for p in each.must_have]
            suppressed = [~m["value"].rlike(p) for p in allowed]
            fits = F.lit(True)
            for test in (*has, *suppressed, apart):
                fits &= test
            return fits

        candidates = F.transform(F.filter("_matches", plausible), lambda m: F.struct(
            m["start"], m["end"], F.split(m["value"], "").alias("chars")))
        random = F.filter(candidates, lambda m: top_entropy(m["chars"], each.window) >= each.entropy)
        rows = rows.withColumn("_spans", F.concat("_spans", spans(random, each.kind)))
    order = {kind: i for i, kind in enumerate(["assign", *[k for k, _ in PLAIN], *[c.kind for c in classes]])}
    ranks = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])
    ranked = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"], ranks[s["kind"]].alias("rank"), s["end"], s["kind"])))
    found = F.transform(ranked, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return rows.select("_row.*", found.alias(name))
