"""Secrets by pattern and by entropy.

Named patterns give the base spans.  Beside them, long strings without spaces
are candidates: a window slides over each one, the counts of its characters
are updated by the one that enters and the one that leaves, and a string whose
most disordered window reaches the threshold of its character class is a
secret, unless the allow-list names it.

Everything is built from Spark expressions.  Spark gives the matches of a
pattern but not their places; a text split at the same pattern gives the gaps
between them, and the lengths of both add up to the places.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import id_and_text

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_CHARS = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")
#: Matches whose places are added up at once.
SLICE = 256
SPANS = "array<struct<start:int,end:int,rank:int,kind:string>>"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one alphabet: what they match, what they must contain, and the window's size and least bits."""

    kind: str
    pattern: str
    contains: tuple[str, ...]
    window: int
    bits: float


CLASSES = (
    CharacterClass("entropy_mixed", r"[A-Za-z0-9+/_=-]{24,}", ("[0-9]", "[a-z]", "[A-Z]"), 24, 4.0),
    CharacterClass("entropy_upper", r"[A-Z0-9]{20,}", ("[0-9]", "[A-Z]"), 20, 3.6),
    CharacterClass("entropy_lower", r"(?<![A-Za-z0-9])[a-z0-9]{20,}(?![A-Za-z0-9])", ("[0-9]", "[g-z]"), 20, 3.6),
)
#: Strings of high entropy that are no secrets: UUIDs, and placeholders of documentation.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"(?i)example|placeholder|changeme")


def _spans(text: Column, pattern: str, rank: int, kind: str, passes) -> Column:
    """Places of the matches of ``pattern`` for which ``passes(match, its number)`` holds."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sizes = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(matches, passes).alias("passes"))
    none = F.array().cast(SPANS)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))  # a last gap has no match after it
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(match["passes"], F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).cast(SPANS).alias("found"))

    def joined(state: Column, part: Column) -> Column:
        """The spans of a slice, moved to where the slice begins."""
        moved = F.transform(part["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["rank"].alias("rank"),
            s["kind"].alias("kind")))
        return F.struct((state["at"] + part["at"]).alias("at"),
                        F.concat(state["found"], F.array(moved)).cast(f"array<{SPANS}>").alias("found"))

    # adding to a list copies it, so places are added up in slices and these are joined once
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / SLICE).cast("int")),
                         lambda i: F.aggregate(F.slice(sizes, i * SLICE + 1, F.lit(SLICE)), begin, add))
    found = F.aggregate(slices, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found")),
                        joined, lambda s: F.flatten(s["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _term(n: Column) -> Column:
    """What the n-th equal character adds to the sum of n*log2(n)."""
    return F.when(n > 1, n * F.log2(n) - (n - 1) * F.log2(F.greatest(n - 1, F.lit(1)))).otherwise(F.lit(0.0))


def _named(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def most_bits(string: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of ``string``."""
    start = F.struct(F.lit(0).alias("i"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def slide(places: Column) -> Column:
        """``places``: each character as a number from 0."""
        none = F.transform(F.sequence(F.lit(0), F.array_max(places)), lambda _: F.lit(0))

        def step(state: Column, entering: Column) -> Column:
            leaving = F.coalesce(F.get(places, state["i"] - window), F.lit(-1))
            before = F.coalesce(F.get(state["counts"], leaving), F.lit(0))
            counts = F.transform(state["counts"], lambda n, k: n + (k == entering).cast("int")
                                 - (k == leaving).cast("int"))
            now = F.get(state["counts"], entering) + 1 - (entering == leaving).cast("int")
            total = state["sum"] - _term(before) + _term(now)
            return F.struct((state["i"] + 1).alias("i"), total.alias("sum"),
                            F.when(state["i"] + 1 >= window, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"), counts.alias("counts"))

        return F.aggregate(places, start.withField("counts", none), step,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    def numbered(chars: Column) -> Column:
        return _named(F.array_distinct(chars), lambda symbols: F.transform(
            chars, lambda c: (F.array_position(symbols, c) - 1).cast("int")))

    return _named(_named(F.split(string, ""), numbered), slide)


def _disordered(of: CharacterClass, candidate: Column) -> Column:
    suspect = F.lit(True)
    for part in of.contains:
        suspect &= candidate.rlike(part)
    for pattern in ALLOWED:
        suspect &= ~candidate.rlike(pattern)
    return F.when(suspect, most_bits(candidate, of.window) >= of.bits).otherwise(F.lit(False))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its secrets as base_spans and more_spans, by start.

    ``more_spans`` holds the strings of high entropy that touch no base span.
    Null and empty texts have none; repeated rows get equal rows; an empty
    table gives an empty result; extra columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    text, always = F.col("text"), lambda m: F.lit(True)
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    base = F.concat(_spans(text, ASSIGN, 0, "assign", lambda m, i: F.length(F.get(values, i)) >= ASSIGNED_CHARS),
                    _spans(text, ACCESS, 1, "access", always), _spans(text, HEX, 2, "hex", always))
    more = F.concat(*[_spans(text, c.pattern, 3 + k, c.kind, partial(_disordered, c))
                      for k, c in enumerate(CLASSES)])
    found = docs.select("doc_id", F.sort_array(base).alias("base_spans"), F.sort_array(more).alias("more"))
    return found.select("doc_id", "base_spans", F.filter("more", lambda s: ~F.exists(
        "base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).alias("more_spans"))


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text, one row per document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base_spans", partial(_is_kind, k))).cast("long").alias(f"n_{k}")
              for k in BASE_KINDS]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"),
        joined(F.sort_array(F.concat("base_spans", "more_spans"))).alias("spans"))
