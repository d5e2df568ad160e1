"""Language-model scores against plain Python, and the exchange of counts between many blocks."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import count_exchange, lm_score


def scores_by_hand(texts: list[str], train: list[bool]) -> list[float]:
    docs = [["<s>", *re.findall(r"[^\x20\x09-\x0D]+", t.lower()), "</s>"] for t in texts]
    learned = [d for d, t in zip(docs, train) if t]
    words, pairs = Counter(w for d in learned for w in d), Counter(p for d in learned for p in zip(d, d[1:]))
    total = sum(words.values()) - len(learned)
    types = len(words) - 1

    def shares(before, word, own_words=Counter(), own_pairs=Counter()):
        seen = words[before] - own_words[before]
        rest = total - (sum(own_words.values()) - 1 if own_words else 0)
        return ((pairs[before, word] - own_pairs[before, word]) / max(seen, 1), (words[word] - own_words[word]) / rest,
                math.ceil(math.log2(seen + 1)))

    def cell(share):
        return round(math.log10(share) * lm_score.CELLS) if share else lm_score.LEAST * lm_score.CELLS

    cells = defaultdict(int)
    for d in learned:
        own = Counter(d), Counter(zip(d, d[1:]))
        for before, word in zip(d, d[1:]):
            after, alone, group = shares(before, word, *own)
            cells[group, cell(after), cell(alone)] += 1
    weights = lm_score.learned_weights(np.array([[*k, n] for k, n in cells.items()], float), types)
    scores = []
    for d in docs:
        score = 0.0
        for before, word in zip(d, d[1:]):
            after, alone, group = shares(before, word)
            score += math.log10(weights[group] @ [after, alone, 1 / (types + 1)])
        scores.append(score)
    return scores


@pytest.mark.parametrize("fan", [64, 3])
def test_scores_equal_plain_python(spark, monkeypatch, fan):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(count_exchange, "FAN", fan)
    rnd = random.Random(1)
    vocabulary = [f"W{int(rnd.paretovariate(0.7))}" for _ in range(500)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in lm_score.language_scores(docs, F.col("doc_id") % 7 != 2).collect()}
    expected = scores_by_hand(texts, [i % 7 != 2 for i in range(len(texts))])
    assert all(math.isclose(found[i], e, rel_tol=1e-9) for i, e in enumerate(expected))


@pytest.mark.parametrize("blocks", [1, 4, 5, 30])
def test_every_block_gets_the_totals_of_its_keys(spark, monkeypatch, blocks):
    monkeypatch.setattr(count_exchange, "FAN", 4)
    random_ = np.random.default_rng(blocks)
    shared = random_.integers(0, 2 ** 64, 300, np.uint64)
    keys = [np.unique(random_.choice(shared, 100)) for _ in range(blocks)]
    totals = Counter(int(k) for own in keys for k in own)
    exchange = count_exchange.CountExchange(blocks)
    asked = pa.concat_tables([exchange.questions(b, own, np.ones(len(own))) for b, own in enumerate(keys)])
    rows = exchange.totals(spark.createDataFrame(asked.to_pylist(), count_exchange.ROW_SCHEMA)).collect()
    for b, own in enumerate(keys):
        parts = sorted((r["place"], r["totals"]) for r in rows if r["block"] == b)
        assert np.concatenate([count_exchange.unpacked(p) for _, p in parts]).tolist() == [totals[int(k)] for k in own]
    assert sum(r["tokens"] or 0 for r in rows) == sum(n for k, n in totals.items() if k % 2 == 0)
    assert sum(r["types"] or 0 for r in rows) == sum(k % 2 == 0 for k in totals)
    assert max(asked.num_rows, len(rows)) <= 4 * blocks


def test_rows_grow_in_proportion_to_blocks():
    keys = np.sort(np.random.default_rng(0).integers(0, 2 ** 64, 5000, np.uint64))
    for blocks in (100, 10_000, 10_000_000):
        assert count_exchange.CountExchange(blocks).questions(blocks - 1, keys, keys).num_rows <= count_exchange.FAN
