"""URL rules found through their rarest word.

A rule names a host, its subdomains included, and may go on with the start of
a path; ``*`` stands for any characters.  Trying every rule on every URL
would cost rules times URLs.  Instead each rule is filed under one word that
every URL it fits must contain: of the rule's whole words, the one that the
fewest URLs of the table have.  The words of a URL look up candidate rules,
and only these run their regular expressions.

The filed rules are a constant of the query plan, made from the caller's list,
so judging a table needs no join and no shuffle.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9]+"
ENTRY = "struct<word:string,site:boolean,length:int,place:int,rule:string,regex:string,verdict:string>"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host or host/path; a site rule (``site``) outranks the others."""

    pattern: str
    verdict: str = "block"
    site: bool = False

    def words(self) -> list[str]:
        """Words that stand whole in every URL the rule fits; no text at all fits every URL."""
        found = []
        for word in re.finditer(WORD, self.pattern):
            before, after = self.pattern[:word.start()][-1:], self.pattern[word.end():][:1]
            ends = after or "/" not in self.pattern  # a path may go on within its last word
            if before != "*" and after != "*" and ends:
                found.append(word[0])
        return found or [""]

    def regex(self) -> str:
        """What the rule fits in a text of host and path."""
        host, slash, path = self.pattern.partition("/")
        host = "[^/]*".join(map(re.escape, host.split("*")))
        path = ".*".join(map(re.escape, path.split("*")))
        return rf"(?s)\A(?:[^/]*\.)?{host}" + (f"/{path}" if slash else r"(?:/|\z)")


#: Advertising, gambling and other pages that aren't worth reading.
UNWANTED = [UrlRule(pattern) for pattern in (
    "ads-*", "adult-*", "casino-*", "cheap-pills.*", "free-bets.*", "spam-*",
    "*/cart/", "*/login/", "*/wp-admin/",
)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_words(text: Column) -> Column:
    """Distinct words of a URL, and the empty word that all have."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(f"({WORD})"))))


def word_counts(texts: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many rows of ``address`` each of ``words`` occurs, over the whole table."""
    found = texts.select(F.explode(url_words(F.col("address"))).alias("word")).where(F.col("word").isin(*words))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def filed_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> list[list[dict]]:
    """The rules in boxes numbered by a checksum of their rarest word."""
    boxes = defaultdict(list)
    for place, rule in enumerate(rules):
        word = min(rule.words(), key=lambda w: (counts.get(w, 0), w))
        boxes[zlib.crc32(word.encode()) % len(rules)].append({
            "word": word, "site": rule.site, "length": len(rule.pattern), "place": -place,
            "rule": rule.pattern, "regex": rule.regex(), "verdict": rule.verdict})
    return [boxes[i] for i in range(len(rules))]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = tuple(UNWANTED), default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, pattern, verdict.

    Of the rules that fit a URL, site rules come before others, then the
    longest wins, then the first in the list.  ``rule`` names the site rule
    that decided, ``pattern`` the other rule; where no rule fits, both are
    null and ``default`` is the verdict.  Null URLs and URLs without ``://``
    have an empty host and path.  Repeated rows and null ids are judged like
    any other; other columns are ignored.
    """
    host, path = host_and_path(pages[url_col].cast("string"))
    split = pages.select(pages[id_col].alias("page_id"), F.coalesce(host, F.lit("")).alias("host"),
                         F.coalesce(path, F.lit("")).alias("path"))
    texts = split.withColumn("address", F.concat("host", "path"))
    if not rules:
        best = F.lit(None).cast(ENTRY)
    else:
        boxes = filed_rules(rules, word_counts(texts, {w for rule in rules for w in rule.words()}))
        filed = F.from_json(F.lit(json.dumps(boxes)), f"array<array<{ENTRY}>>")

        def candidates(word: Column) -> Column:
            box = F.get(filed, F.pmod(F.crc32(word.cast("binary")), F.lit(len(boxes))).cast("int"))
            return F.filter(box, lambda rule: rule["word"] == word)

        found = F.flatten(F.transform(url_words(F.col("address")), candidates))
        fitting = F.filter(found, lambda rule: F.regexp_like(F.col("address"), rule["regex"]))
        best = F.array_max(F.transform(fitting, lambda rule: F.struct(
            *[rule[c].alias(c) for c in ("site", "length", "place", "rule", "verdict")])))
    return texts.withColumn("best", best).select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
