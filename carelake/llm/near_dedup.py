"""Near-duplicates by MinHash with sequential Bayesian verification.

Documents whose shingle sets are equal are first joined into one.  MinHash
signatures of the rest are cut into bands, and documents that agree in a band
are candidates.  Candidates' signatures are compared a batch at a time, and a
pair is dropped as soon as the posterior says that it is hardly similar
enough.  Survivors are decided on their full sets.

A bucket of a band may hold a large part of all documents, so its pairs are
not all formed.  First each member is compared with the bucket's smallest one.
Then only members that are not yet linked to the bucket's largest component
are compared with members of other components, which loses no link: all other
pairs are connected already.

Documents that share a long passage and little else crowd into one bucket and
stay apart there.  Members of crowded buckets are therefore paired by their
rarest shingles instead.  Similar documents differ in few shingles, so they
share one of these, while the passage is too common to be among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.frames import id_and_text, sized, stored, text_slices
from carelake.llm.word_hashes import hashed_words, mix, odd_numbers

#: A pair of similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
#: Signature places compared at a time, and the chance of dropping a similar pair at each look.
BATCH, MISS = 32, 1e-6
#: Members from which a bucket is crowded, and documents from which a shingle is common.
CROWD = 32
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"

_FACTORS = odd_numbers(BANDS * ROWS, 2).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = odd_numbers(BANDS * ROWS, 3).astype(np.uint32)[:, None]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, one without words none."""
    words, bounds = hashed_words(texts)
    factors = odd_numbers(size, 4)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[a:a]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of the hash functions."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mix((rows * odd_numbers(ROWS, 5)).sum(axis=2) + odd_numbers(BANDS, 6)).view(np.int64)


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, keys, signed = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signed.append(signature(shingles))
            signed = np.array(signed)
            bands = pa.ListArray.from_arrays(np.arange(0, len(signed) * BANDS + 1, BANDS, dtype=np.int32),
                                             band_keys(signed).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([s.tobytes() for s in signed], pa.binary()), bands],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"])
    return sketch


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """For each batch end, the matches below which similarity ``percent`` has a posterior chance under ``miss``."""
    s = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(seen + 1):
            log = m * np.log(s) + (seen - m) * np.log(1 - s)
            posterior = np.exp(log - log.max())
            if posterior[s >= percent / 100].sum() >= miss * posterior.sum():
                needed.append(m)
                break
    return needed


def _comparer(percent: int):
    needed = least_matches(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                    for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return compare


def _only(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose doc_id is in the stored table ``ids``, without a shuffle while that is small."""
    return df.join(sized(ids), "doc_id", "left_semi")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


class _Verifier:
    """Decides pairs (a, b) of documents: signatures first, then full sets."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, size: int, percent: int):
        self.docs, self.sketches, self.size, self.percent = docs, sketches, size, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        spark = self.docs.sparkSession
        pairs = stored(spark, pairs.distinct(), "near-dedup-pairs")
        signatures = _only(self.sketches.select("doc_id", "signature"), self._ids(pairs))
        likely = _with_both(pairs, signatures, "signature").mapInArrow(_comparer(self.percent), "a long, b long")
        likely = stored(spark, likely, "near-dedup-likely")
        shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
        return stored(spark, _with_both(likely, self.sets(self._ids(likely)), "shingles")
                      .withColumn("shared", shared).where(100 * F.col("shared") >= self.percent * union)
                      .select("a", "b").distinct(), "near-dedup-links")

    def sets(self, ids: DataFrame) -> DataFrame:
        """(doc_id, shingles) of the documents in the stored table ``ids``."""
        size = self.size

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                shingles = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shingles, pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])

        full = _only(self.docs, ids).mapInArrow(sets, "doc_id long, shingles array<long>")
        return stored(self.docs.sparkSession, full, "near-dedup-sets")

    def rare_shingles(self, ids: DataFrame) -> DataFrame:
        """(key, node, rest) for the rarest shingles of the documents in ``ids``.

        A document's shingles are put in order, common ones last.  ``rest``
        counts those from this one on; two documents whose first shared one
        is this share no more than the lesser rest.  A shingle is left out
        where even that is under ``percent`` of the set.  Rows that repeat a
        document count once.
        """
        sets = self.sets(ids).withColumn("set", F.xxhash64("shingles")).dropDuplicates(["doc_id", "set"])
        each = sets.select(F.col("doc_id").alias("node"), "set", F.size("shingles").alias("size"),
                           F.explode("shingles").alias("key"))
        common = stored(ids.sparkSession, each.groupBy("key").count().where(F.col("count") > CROWD)
                        .select("key", F.lit(True).alias("common")), "near-dedup-common")
        place = F.row_number().over(Window.partitionBy("node", "set").orderBy(F.col("common").asc_nulls_first(), "key"))
        return (each.join(sized(common), "key", "left").withColumn("rest", F.col("size") - place + 1)
                .where(100 * F.col("rest") >= self.percent * F.col("size")).select("key", "node", "size", "rest"))

    def _ids(self, pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
        return stored(self.docs.sparkSession, ids, "near-dedup-ids")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of every linked document: the smallest id that it reaches.

    Every document takes the least label around it, then the label of its
    label, until none changes.
    """
    spark = links.sparkSession
    edges = stored(spark, links.union(links.select("b", "a")).toDF("doc_id", "near"), "links")
    labels = edges.groupBy("doc_id").agg(F.least("doc_id", F.min("near")).alias("component"))
    while True:
        labels = stored(spark, labels, "labels")
        of = labels.toDF("near", "offer")
        around = edges.join(of, "near").groupBy("doc_id").agg(F.min("offer").alias("around"))
        jumped = of.toDF("component", "jump")
        new = (labels.join(around, "doc_id").join(jumped, "component")
               .select("doc_id", F.least("component", "around", "jump").alias("component"),
                       (F.least("around", "jump") < F.col("component")).alias("changed")))
        new = stored(spark, new, "labels")
        if new.where("changed").isEmpty():
            return labels
        labels = new.drop("changed")


def _mixed(keyed: DataFrame, linked: DataFrame) -> DataFrame:
    """Rows (key, node, size, rest) of keys with several components, with their own component, the key's largest and members."""
    own = F.coalesce("component", "node").alias("component")
    labelled = stored(keyed.sparkSession, keyed.join(linked, "node", "left").select(*keyed.columns, own), "near-dedup-labelled")
    largest = (labelled.groupBy("key", "component").count().groupBy("key")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("members"),
                    F.count("*").alias("n")).where("n > 1").drop("n"))
    return stored(keyed.sparkSession, labelled.join(largest, "key"), "near-dedup-mixed")


def _apart(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a key's nodes in different components that can share enough shingles."""
    minor = mixed.where("component <> largest").select("key", *[F.col(c).alias(f"minor_{c}")
                                                                for c in ("node", "size", "rest", "component")])
    pairs = minor.join(mixed, "key").where(
        (F.col("component") != F.col("minor_component"))
        & ((100 + percent) * F.least("rest", "minor_rest") >= percent * (F.col("size") + F.col("minor_size"))))
    return pairs.select(F.least("node", "minor_node").alias("a"), F.greatest("node", "minor_node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when 100 times the size of the intersection of
    their sets of ``shingle``-word runs is at least ``percent`` times that of
    the union.  component_id is the smallest id that a document reaches; that
    document is kept.  A text without words, null included, has an empty set
    and no links.  Rows that share an id count as one document; rows without
    an id are linked with nothing and kept.  An empty table gives an empty
    result; extra columns are ignored.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    sketches = stored(spark, docs.mapInArrow(_sketcher(shingle), SKETCH_SCHEMA), "near-dedup-sketches")
    filled_sets = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(spark, filled_sets.groupBy("set_key").agg(F.min("doc_id").alias("node")), "near-dedup-classes")

    nodes = filled_sets.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    banded = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"),
                          F.col("n_shingles").alias("size"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    buckets = stored(spark, banded.join(shared.drop("last"), "band"), "near-dedup-buckets")

    verifier = _Verifier(docs, sketches, shingle, percent)
    links = verifier.links(buckets.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")))

    # what the first look left apart
    linked = components(links).withColumnRenamed("doc_id", "node")
    in_bands = _mixed(buckets.select(F.col("band").alias("key"), "node", "size", F.col("size").alias("rest")), linked)
    crowded = in_bands.where(F.col("members") > CROWD).select(F.col("node").alias("doc_id")).distinct()
    by_shingle = _mixed(verifier.rare_shingles(stored(spark, crowded, "near-dedup-crowded")), linked)
    more = verifier.links(_apart(in_bands.where(F.col("members") <= CROWD), percent).union(_apart(by_shingle, percent)))
    ends = components(links.union(more)).withColumnRenamed("doc_id", "node")

    of_set = classes.join(ends, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    found = F.coalesce("component", "doc_id")
    return sketches.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), found).alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))
