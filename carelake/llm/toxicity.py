"""Toxicity by a small convolutional network over hashed words.

Each word's embedding is the sum of two, found by the hashes of the word and of
its first letters, so that endings never seen before do no harm.  Filters one, two and three
words wide slide over the whole text, the greatest response of each is kept,
and a logistic layer turns them into a score.  The network learns from
every labelled document: they lie in shards, each shard takes the common network
through an epoch in numpy, and Spark averages the results before the next one.
It then scores every document where it lies.  Scores depend on the text alone; each language only has a threshold
of its own.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import filled, text_slices
from carelake.llm.word_hashes import hashed_words
from carelake.session import measured

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
#: Labelled documents that one task takes the network through, about.
SHARD = 8_000
#: Pieces in which the shards' networks are added up.
SLICES = 32
EPOCHS, RATE, DECAY = 5, 0.02, 1e-4
PREFIX_BYTES = 4
#: Every so many labelled documents, one is kept for calibration.
CALIBRATE_EVERY = 4
DEFAULT_THRESHOLD = 0.7


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the texts' words, two for each, and each text's first word.

    Row 0 stands for no word; two of them go before each text, so that a wide
    filter never reaches into another text, and one is the text of an empty
    one.
    """
    words, bounds = hashed_words(texts)
    lengths = np.diff(bounds)
    room = 2 + np.maximum(lengths, 1)
    firsts = np.cumsum(room) - room + 2
    rows = np.zeros((room.sum(), 2), np.int64)
    at = np.arange(len(words)) + np.repeat(firsts - bounds[:-1], lengths)
    for k, hashes in enumerate((words, hashed_words(texts, PREFIX_BYTES)[0] + np.uint64(1))):
        rows[at, k] = 1 + hashes % np.uint64(BUCKETS - 1)
    return rows, firsts


class TextCnn:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.words = random.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        self.words[0] = 0
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = -1.0
        self.scale, self.shift = 1.0, 0.0
        self.thresholds: dict[str, float] = {}

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Each filter's response at each word and those before it."""
        words = self.words[rows].sum(axis=1)
        return [sum(np.roll(words @ f[-1 - back], back, axis=0) for back in range(len(f))) for f in self.filters]

    def start_from_counts(self, seen: np.ndarray, totals: np.ndarray) -> None:
        """Set the first dimension to how much likelier a word makes the label, less for rare words.

        ``seen`` tells for each class how many of its ``totals`` texts have a word.
        """
        share = (seen + 0.5) / (totals[:, None] + 1)
        every = seen.sum(axis=0)
        self.words[:, 0] += np.clip(np.log(share[1] / share[0]) * every / (every + 3), -1, 4) / 2
        self.words[0] = 0
        for f in self.filters:
            f[-1, 0] = np.abs(f[-1, 0]) + 0.3

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, epoch: int, seed: int = 0) -> None:
        """One epoch of gradient descent, a text at a time; ``weight`` is that of each class."""
        orders = np.random.default_rng(seed)
        order = [orders.permutation(len(texts)) for _ in range(epoch + 1)][-1]
        rate = RATE / (1 + epoch)
        for i in order:
            rows = texts[i]
            responses = [r[2:] for r in self.responses(rows)]
            best = [r.argmax(axis=0) for r in responses]
            pooled = np.concatenate([r[b, range(FILTERS)] for r, b in zip(responses, best)])
            active = np.maximum(pooled, 0)
            wrong = 1 / (1 + np.exp(-(active @ self.out + self.bias))) - labels[i]
            step = np.float32(rate * weight[labels[i]] * wrong)
            back = step * self.out * (pooled > 0)
            self.out -= step * active + DECAY * rate * self.out
            self.bias -= step
            for k, (f, b) in enumerate(zip(self.filters, best)):
                g = back[k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(f)):
                    at = rows[b + 2 - (len(f) - 1 - j)]
                    change = g[:, None] * f[j].T
                    f[j] -= (self.words[at].sum(axis=1) * g[:, None]).T
                    for row in at.T:
                        np.subtract.at(self.words, row, change)
        self.words[0] = 0

    def parameters(self) -> list[np.ndarray]:
        """What the shards average, besides the words' embeddings."""
        return [*self.filters, self.out, np.array([self.bias])]

    def average(self, sums: np.ndarray) -> None:
        """Take the mean of the shards' networks (see ``_learned``); a word's is that of the shards that have it."""
        words, shards, rest = np.split(sums, np.cumsum([BUCKETS * SIZE, BUCKETS]))
        has = shards > 0
        self.words[has] = words.reshape(BUCKETS, SIZE)[has] / shards[has, None]
        means = np.split(rest[:-1] / rest[-1], np.cumsum([p.size for p in self.parameters()])[:-1])
        *filters, out, bias = (m.reshape(p.shape).astype(p.dtype) for m, p in zip(means, self.parameters()))
        self.filters, self.out, self.bias = filters, out, float(bias[0])

    def margins(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The network's output before calibration, for texts laid end to end."""
        ends = np.append(firsts[1:] - 2, len(rows))
        spans = np.column_stack([firsts, np.minimum(ends, len(rows) - 1)]).ravel()
        pooled = []
        for r in self.responses(rows):
            greatest = np.maximum.reduceat(r, spans, axis=0)[::2]
            greatest[-1] = np.maximum(greatest[-1], r[-1])  # the last span stops before the last word
            pooled.append(greatest)
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias

    def scores(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margins(rows, firsts) + self.shift, -30, 30)))

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Fit scale and shift so that scores are probabilities under the given weights."""
        x = np.column_stack([margins, np.ones(len(margins))])
        theta, ridge = np.array([1.0, 0.0]), np.array([0.1, 0.1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (weights * (p - labels)) + ridge * (theta - [1, 0])
            curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            theta = theta - np.linalg.solve(curve, slope)
        self.scale, self.shift = max(theta[0], 1e-3), theta[1]

    def calibrate_languages(self, scores: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> None:
        """For each language with toxic documents, the threshold of the best F1; each entry stands for ``counts`` of them."""
        for language in set(languages) - {None}:
            own = languages == language
            if labels[own].any():
                steps = np.linspace(0.05, 0.95, 19)
                n, toxic = counts[own], labels[own]
                f1 = [2 * n[toxic & (scores[own] >= t)].sum() / (n[toxic].sum() + n[scores[own] >= t].sum()) for t in steps]
                best = np.flatnonzero(np.isclose(f1, max(f1)))
                self.thresholds[language] = float(steps[best[len(best) // 2]])


def _with_language(docs: DataFrame, lang_col: str) -> DataFrame:
    lang = docs[lang_col] if lang_col in docs.columns else F.lit(None)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), filled(docs["text"]).alias("text"),
                       lang.cast("string").alias("lang"))


def _texts(shard: pd.DataFrame, kept: bool) -> tuple[list[np.ndarray], np.ndarray, pd.DataFrame]:
    """Words and labels of a shard's texts: those kept for calibration, or the others."""
    shard = shard.sort_values(["doc_id", "label"], kind="stable")
    turn = shard.groupby("label").cumcount() + shard["shard"]  # shards begin at different turns, for labels with few texts
    chosen = shard[(turn % CALIBRATE_EVERY == 0) == kept]
    return ([np.frombuffer(w, np.uint32).astype(np.int64).reshape(-1, 2) for w in chosen["words"]],
            chosen["label"].to_numpy(int), chosen)


def _summed(shards: DataFrame, work: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``work`` makes of each shard, added up slice by slice on the executors."""
    def slices(shard: pd.DataFrame) -> pd.DataFrame:
        parts = np.array_split(work(shard).astype(np.float32), SLICES)
        return pd.DataFrame({"slice": range(SLICES), "part": [p.tobytes() for p in parts]})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(float) for p in parts["part"])
        return pd.DataFrame({"slice": parts["slice"][:1], "part": [total.tobytes()]})

    schema = "slice int, part binary"
    rows = shards.groupBy("shard").applyInPandas(slices, schema).groupBy("slice").applyInPandas(added, schema).collect()
    return np.concatenate([np.frombuffer(r["part"]) for r in sorted(rows, key=lambda r: r["slice"])])


def _word_counts(shard: pd.DataFrame) -> np.ndarray:
    """For each class, how many texts have each word, then how many texts there are."""
    texts, labels, _ = _texts(shard, kept=False)
    seen = np.zeros((2, BUCKETS))
    for rows, label in zip(texts, labels):
        seen[label, np.unique(rows)] += 1
    return np.append(seen.ravel(), np.bincount(labels, minlength=2))


def _learned(shard: pd.DataFrame, model: TextCnn, weight: np.ndarray, epoch: int) -> np.ndarray:
    """The network after an epoch over one shard: embeddings of the words it has, which these are, all else, and a one."""
    texts, labels, _ = _texts(shard, kept=False)
    has = np.zeros(BUCKETS, bool)
    for rows in texts:
        has[rows] = True
    net = copy.deepcopy(model)
    net.learn(texts, labels, weight, epoch)
    return np.concatenate([(net.words * has[:, None]).ravel(), has, *[p.ravel() for p in net.parameters()], [1]])


def trained_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", lang_col: str = "lang") -> TextCnn:
    """Train on all labelled documents; one in ``CALIBRATE_EVERY`` of each class sets scale and thresholds instead.

    ``labels`` has doc_id and the label; nulls are left out.  With only one
    class, or none, every score is the share of that class.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = measured(known.where("label IN (0, 1)"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, firsts = word_buckets(batch.column("text"))
            parts = np.split(rows.astype(np.uint32), firsts[1:] - 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), batch.column("lang"), pa.array([p.tobytes() for p in parts])],
                names=["doc_id", "label", "lang", "words"])

    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    count = -(-sum(totals.values()) // SHARD) or 1
    shards = (_with_language(docs, lang_col).join(known, "doc_id").select("doc_id", "text", "label", "lang")
              .mapInArrow(hashed, "doc_id long, label int, lang string, words binary")
              .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))
              .repartition(count, "shard").persist(StorageLevel.DISK_ONLY))
    try:
        return _trained(shards, totals)
    finally:
        shards.unpersist()


def _trained(shards: DataFrame, totals: dict[int, int]) -> TextCnn:
    model = TextCnn()
    found = {r["label"]: r["count"] for r in shards.groupBy("label").count().collect()}
    if len(found) < 2:
        model.out[:] = 0
        model.bias = 3.0 if found.get(1) else -3.0
        return model
    counts = _summed(shards, _word_counts)
    seen, texts = counts[:-2].reshape(2, BUCKETS), counts[-2:]
    model.start_from_counts(seen, texts)
    weight = texts.sum() / (2 * np.maximum(texts, 1))
    for epoch in range(EPOCHS):
        model.average(_summed(shards, partial(_learned, model=model, weight=weight, epoch=epoch)))

    def judged(shard: pd.DataFrame) -> pd.DataFrame:
        texts, _, rows = _texts(shard, kept=True)
        margins = [float(model.margins(r, np.array([2]))[0]) for r in texts]
        return rows[["label", "lang"]].assign(margin=np.round(np.array(margins, float), 3))

    kept = (shards.groupBy("shard").applyInPandas(judged, "label int, lang string, margin double")
            .groupBy("label", "lang", "margin").count().toPandas().sort_values(["margin", "label"]))
    margins, labels_, n = kept["margin"].to_numpy(float), kept["label"].to_numpy(int), kept["count"].to_numpy(float)
    share = np.array([totals[0], totals[1]]) / sum(totals.values()) / np.maximum(np.bincount(labels_, n, 2), 1)
    model.calibrate(margins, labels_, n * share[labels_] * n.sum())
    scores = 1 / (1 + np.exp(-(model.scale * margins + model.shift)))
    model.calibrate_languages(scores, labels_.astype(bool), kept["lang"].to_numpy(object), n)
    return model


def toxicity_scores(docs: DataFrame, model: TextCnn, lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, score, flagged.

    ``flagged`` compares the score with the threshold of the document's
    language, or 0.7 where that is unknown.  Null and empty texts are scored
    as texts without words; repeated rows get equal rows; an empty table gives
    an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in text_slices(batches):
            scores = net.scores(*word_buckets(batch.column("text")))
            least = pd.Series(batch.column("lang").to_pylist(), dtype=object).map(net.thresholds).fillna(DEFAULT_THRESHOLD)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()),
                                              pa.array(scores >= least.to_numpy(float))], names=["doc_id", "score", "flagged"])

    return _with_language(docs, lang_col).mapInArrow(score, "doc_id long, score double, flagged boolean")
