"""Language-model scores by deleted interpolation.

A word's probability mixes its relative frequency after the word before it,
its relative frequency in the corpus, and a uniform share.  The weights depend
on how often the word before was seen, and expectation-maximisation learns
them on all training documents, each one's own counts taken out of the corpus
counts.

The counts cover every training document, and no machine holds them all.
Documents are dealt to blocks by their hashes, and each block learns the totals
of its own distinct n-grams through an exchange of counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.count_exchange import ROW_SCHEMA, CountExchange, unpacked
from carelake.llm.frames import id_and_text, stored, text_slices
from carelake.llm.word_hashes import hashed_words, mix, odd_numbers

#: Text of a block.
BLOCK_BYTES = 4 << 20
#: Bits of a word pair's key beyond those that number the corpus's bytes: at any size, fewer than one pair in 500,000
#: takes the count of another.
SPARE_BITS = 16
#: Contexts are grouped by the power of two of their count.
CONTEXT_GROUPS = 48
#: Cells a decade when probabilities are counted for learning, and the least exponent.
CELLS, LEAST = 10, -18
END, PAIR_FACTOR = np.uint64(3), odd_numbers(1, 7)[0]
START = np.uint64(5)
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Tokens:
    """Tokens of some documents, each document closed by an end token.

    ``words`` and ``pairs`` are keys of each token alone and after the one
    before it; word keys are even, all others odd.
    """

    def __init__(self, docs: pa.Table, pair_bits: int):
        hashed = [hashed_words(b.column("text")) for b in text_slices(iter(docs.combine_chunks().to_batches()))]
        lengths = np.concatenate([np.diff(bounds) for _, bounds in hashed]) + 1
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.cumsum(lengths) - lengths
        tokens = np.full(len(self.doc), END)
        inner = np.ones(len(tokens), bool)
        inner[self.starts + lengths - 1] = False
        tokens[inner] = np.concatenate([words for words, _ in hashed])
        before = np.roll(tokens, 1)
        before[self.starts] = START
        self.words = tokens << np.uint64(1)
        unused = np.uint64(64 - pair_bits)
        self.pairs = mix(before * PAIR_FACTOR + tokens) >> unused << unused | np.uint64(1)

    def keys(self) -> np.ndarray:
        """Keys of all tokens, alone and in pairs, and one of each document's start."""
        return np.concatenate([self.words, self.pairs, np.full(len(self.starts), START)])


def _asker(exchange: CountExchange, pair_bits: int):
    def ask(docs: pa.Table) -> pa.Table:
        """One block's distinct keys with their counts in training documents."""
        tokens = Tokens(docs, pair_bits)
        every, where = np.unique(tokens.keys(), return_inverse=True)
        train = docs.column("train").to_numpy()
        seen = np.concatenate([train[tokens.doc], train[tokens.doc], train])
        counts = np.bincount(where[seen], minlength=len(every))
        return exchange.questions(docs.column("block")[0].as_py(), every, counts)
    return ask


class _Counted:
    """A block's tokens with their corpus counts: alone, after the token before, and of that token."""

    def __init__(self, docs: pa.Table, answers: pa.Table, pair_bits: int):
        self.tokens = t = Tokens(docs, pair_bits)
        every, self.where = np.unique(t.keys(), return_inverse=True)
        parts = sorted(zip(answers.column("place").to_pylist(), answers.column("totals").to_pylist()))
        self.totals = np.concatenate([unpacked(p) for _, p in parts]).astype(float)
        n = len(t.doc)
        self.word, self.pair = self.where[:n], self.where[n:2 * n]
        self.context = np.roll(self.word, 1)
        self.context[t.starts] = np.searchsorted(every, START)


def _shares(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Relative frequency after the context and alone, and the context's group.

    A pair whose key is another's too may count more often than its context;
    its share is still at most 1.
    """
    group = np.minimum(np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(int), CONTEXT_GROUPS - 1)
    return np.minimum(pair, context) / np.maximum(context, 1), word / np.maximum(total, 1), group


def _learner(tokens: int, pair_bits: int):
    def learn(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Counts of training tokens by context group and both shares, each document's own counts taken out."""
        c = _Counted(docs, answers, pair_bits)
        t, size = c.tokens, len(c.totals)
        doc = np.concatenate([t.doc, t.doc, np.arange(len(t.starts))])
        _, own, times = np.unique(doc * size + c.where, return_inverse=True, return_counts=True)
        n, own = len(t.doc), times[own]
        own_context = np.roll(own[:n], 1)
        own_context[t.starts] = 1
        lengths = np.bincount(t.doc)
        after, alone, group = _shares(c.totals[c.pair] - own[n:2 * n], c.totals[c.context] - own_context,
                                      c.totals[c.word] - own[:n], tokens - lengths[t.doc])
        cells = [np.where(p > 0, np.round(np.log10(np.maximum(p, 10.0 ** LEAST)) * CELLS), LEAST * CELLS).astype(int)
                 for p in (after, alone)]
        seen, span = docs.column("train").to_numpy()[t.doc].astype(bool), 1 - LEAST * CELLS
        found, n = np.unique((group * span - cells[0])[seen] * span - cells[1][seen], return_counts=True)
        rest, alone = np.divmod(found, span)
        group, after = np.divmod(rest, span)
        return pa.table({"context": group, "after": -after, "alone": -alone, "n": n})
    return learn


def learned_weights(cells: np.ndarray, types: int, rounds: int = 60) -> np.ndarray:
    """Weights (after the context, alone, uniform) of each context group, from rows (group, after, alone, n)."""
    weights = np.full((CONTEXT_GROUPS, 3), 1 / 3)
    group, n = cells[:, 0].astype(int), cells[:, 3]
    shares = np.where(cells[:, 1:3] > LEAST * CELLS, 10.0 ** (cells[:, 1:3] / CELLS), 0)
    shares = np.column_stack([shares, np.full(len(cells), 1 / (types + 1))])
    for _ in range(rounds):
        parts = weights[group] * shares
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(group, p, CONTEXT_GROUPS) for p in parts.T]) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scorer(tokens: int, types: int, weights: np.ndarray, pair_bits: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (("doc_id", pa.int64()), ("n_tokens", pa.int64()), (
                "n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))})
        c = _Counted(docs, answers, pair_bits)
        word = c.totals[c.word]
        after, alone, group = _shares(c.totals[c.pair], c.totals[c.context], word, tokens)
        mixed = weights[group, 0] * after + weights[group, 1] * alone + weights[group, 2] / (types + 1)
        by_doc = [np.add.reduceat(v, c.tokens.starts) for v in (
            np.ones(len(word), np.int64), (word > 0).astype(np.int64), np.log10((word + 1) / (tokens + types + 1)),
            np.log10(mixed))]
        return pa.table([docs.column("doc_id"), *by_doc], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def language_scores(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``train`` says, from the column doc_id, which documents are learned from.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens; ``score``
    is the model's log10 probability.  Null and empty texts are one end token;
    repeated rows count and score each; an empty table gives an empty result;
    extra columns are ignored.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"),
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block"))
    pair_bits = min(63, size.bit_length() + SPARE_BITS)
    exchange = CountExchange(blocks)
    asked = dealt.select("text", "train", "block").groupBy("block").applyInArrow(_asker(exchange, pair_bits), ROW_SCHEMA)
    answers = stored(spark, exchange.totals(asked), "ngram-counts")
    tokens, types = (int(n or 0) for n in answers.agg(F.sum("tokens"), F.sum("types")).first())

    def in_blocks(function, schema: str) -> DataFrame:
        return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)

    cells = in_blocks(_learner(tokens, pair_bits), "context long, after long, alone long, n long")
    cells = cells.groupBy("context", "after", "alone").agg(F.sum("n")).toPandas().to_numpy(float).reshape(-1, 4)
    weights = learned_weights(cells, types)
    scored = in_blocks(_scorer(tokens, types, weights, pair_bits), SCORE_SCHEMA)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
