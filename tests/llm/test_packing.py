"""Packed token pieces against the tokenizer's own ids and the least number of sequences."""

import os
import random
import zlib

import numpy as np
import tokenizers

from carelake.llm import packing

SIZE = 64


def test_pieces_hold_all_ids_in_few_sequences(spark):
    rnd = random.Random(2)
    words = ["the", "Ward", "é", "日本語", "😀", "x" * 30, "\n\n", "don't", "12345", "  ", "<|endoftext|>"]
    texts = [None, "", *(" ".join(rnd.choices(words, k=int(rnd.paretovariate(0.8)) % 400)) for _ in range(400))]
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, size=SIZE).collect()

    pieces = {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: r.piece):
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert r.piece == len(pieces[r.doc_id])
        pieces[r.doc_id].append(r.length)
    for own, lengths in zip(ids, pieces.values()):
        assert sum(lengths) == len(own) and len(lengths) == -(-len(own) // SIZE)
        assert all(n == SIZE for n in lengths[1:-1])
    least = -(-sum(map(len, ids)) // SIZE)
    assert len({r.sequence_id for r in rows}) <= least + 1
