"""Quality rules: plain counts, then a hashed n-gram likelihood ratio.

How likely a document is under the n-grams of trusted text, against those of
the whole corpus, is measured per n-gram and compared with a fixed threshold.
N-grams are single words, pairs of neighbouring words, and the pairs of
characters that meet where two words do; they are hashed to a fixed number of
buckets.  The ratios are averaged over the words and the gaps between them.

Everything is built from Spark expressions.  Words stay in their row as an
array, so nothing but bucket counts is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import id_and_text, sized, stored

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
BUCKETS = 10_000
#: Mean log ratio below which a document is rejected, and the n-grams of ratio 0 added to each document, so that a few
#: odd words don't condemn a short text.
MIN_RATIO, PRIOR_GRAMS = -0.25, 20
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 20, 8, 30


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in windows found twice or more, from the windows' hashes."""
    def covered(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda e, i: (F.get(ranked, i - 1)["h"] == e["h"]).eqNullSafe(True)
                         | (F.get(ranked, i + 1)["h"] == e["h"]).eqNullSafe(True))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # a one-element array gives the sorted windows a name, so they are sorted once
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.transform(F.array(ranked), covered)[0])


def _grams(words: Column) -> Column:
    """Buckets of a text's words and of the characters that meet between them; above these, of pairs of words."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    def between(buckets: Column) -> Column:
        return F.slice(buckets, 1, F.greatest(F.size(words) - 1, F.lit(0)))

    single = F.transform(words, lambda w: bucket(w))
    meeting = F.transform(words, lambda w, i: bucket(F.right(w, F.lit(1)), F.left(F.get(words, i + 1), F.lit(1))))
    pairs = F.transform(words, lambda w, i: bucket(w, F.get(words, i + 1)) + BUCKETS)
    return F.concat(single, between(meeting), between(pairs))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket, from all documents.

    ``trusted`` holds ids of good documents, and all of them count.  What
    reaches the driver are two counts a bucket.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).dropna().distinct()
    ids = stored(docs.sparkSession, ids, "trusted")
    grams = (docs.join(sized(ids), docs["doc_id"] == ids["trusted_id"], "left")
             .select(F.col("trusted_id").isNotNull().cast("long").alias("good"), _words(F.col("text")).alias("words"))
             .select("good", F.explode(_grams(F.col("words"))).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect()
    every, good = np.ones(2 * BUCKETS), np.ones(2 * BUCKETS)
    for bucket, n, n_good in counts:
        every[bucket] += n
        good[bucket] += n_good
    every, good = (n.reshape(2, BUCKETS) for n in (every, good))
    return np.round(np.log(good / good.sum(axis=1, keepdims=True))
                    - np.log(every / every.sum(axis=1, keepdims=True)), 4).ravel()


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the base counts, base_failed, the mean log ratio and kept.

    ``trusted`` has a column doc_id.  Null and empty texts have no words and
    fail the base rules; repeated rows get equal rows; with no trusted ids at
    all the ratio judges by corpus frequency alone; an empty table gives an
    empty result; extra columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    ratios = F.lit(log_ratios(docs, trusted))
    words, text = F.col("words"), F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
        .otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    counted = (docs.select("doc_id", "text", _words(text).alias("words"), lines.alias("lines"))
               .select("doc_id", F.size(words).cast("long").alias("n_words"),
                       F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long")
                       .alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       windows.alias("windows"), _grams(words).alias("grams")))
    total = F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get(ratios, g))
    ruled = counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
                           (total / (2 * F.col("n_words") - 1 + PRIOR_GRAMS)).alias("mean_log_ratio"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("mean_log_ratio") >= MIN_RATIO)).alias("kept"),
                        "mean_log_ratio")
