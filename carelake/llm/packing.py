"""Best-two-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised where they lie; only their lengths move.  The lengths
are dealt to groups of bounded size and each group is packed on its own, which
wastes at most one sequence a group.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carelake.llm.frames import id_and_text, stored

#: Splits text into the units that byte-level BPE encodes one by one.
UNIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that the vocabulary defines beside its ranks; they stand whole wherever a text holds them.
ADDED_TOKENS = {"<|endoftext|>": 50256}
END_ID = 2
#: Words whose ids a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 64
#: Pieces that one task packs, and fewer if it also holds their ids.
GROUP_PIECES, GROUP_PIECES_WITH_IDS = 50_000, 10_000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=UNIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


class _Touching(Exception):
    """A space beside other white space, where a text can't be cut into words."""


class _Words(dict):
    """Ids of words as bytes of unsigned 32-bit numbers, encoded when first met."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        super().__init__()
        self.encoding, self.before = encoding, before

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Touching
        ids = id_bytes(self.encoding, self.before + word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids


def id_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()


class Encoder:
    """Ids of whole texts.

    Byte-level BPE starts a new unit at a lone space between words, so words
    are encoded once and looked up afterwards.
    """

    def __init__(self, ranks_file: str):
        self.encoding = _encoding(ranks_file)
        self.first, self.later = _Words(self.encoding, ""), _Words(self.encoding, " ")

    def __call__(self, text: str) -> bytes:
        if len(self.first) + len(self.later) > REMEMBERED_WORDS:
            self.first.clear()
            self.later.clear()
        if any(token in text for token in ADDED_TOKENS):
            return id_bytes(self.encoding, text)
        head, *rest = text.split(" ")
        try:
            return self.first[head] + b"".join(map(self.later.__getitem__, rest))
        except _Touching:
            return id_bytes(self.encoding, text)


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = (tokens - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, tokens, size))]


def token_pieces(docs: DataFrame, ranks_file: str, size: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's pieces of at most ``size`` tokens, its end token included."""
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                for k, (start, n) in enumerate(cut(len(ids) // 4, size)):
                    own = ids[4 * start:4 * (start + n)]
                    rows.append((doc_id, k, start, n, zlib.crc32(own), own if with_ids else b""))
            *columns, own = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(own), "<i4")))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = PIECES_SCHEMA + ", ids array<int>" * with_ids
    return id_and_text(docs, id_col, text_col).mapInArrow(pieces, schema)


class _Shelf:
    """Unpacked pieces by length; bit masks tell which lengths are left."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.size = size
        order = np.argsort(lengths, kind="stable")
        cuts = np.searchsorted(lengths[order], np.arange(1, size + 2))
        self.rows = [[], *(order[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:]))]
        self.mask = sum(1 << n for n, rows in enumerate(self.rows) if rows)
        self.mirror = sum(1 << (size - n) for n, rows in enumerate(self.rows) if rows)

    def take(self, length: int) -> int:
        row = self.rows[length].pop()
        if not self.rows[length]:
            self.mask ^= 1 << length
            self.mirror ^= 1 << (self.size - length)
        return row

    def put(self, length: int, row: int) -> None:
        if not self.rows[length]:
            self.mask ^= 1 << length
            self.mirror ^= 1 << (self.size - length)
        self.rows[length].append(row)

    def largest(self, room: int) -> int:
        """The greatest length left that fits, or 0."""
        return max(0, (self.mask & ((2 << room) - 1)).bit_length() - 1)

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths left whose sum fits ``room`` most tightly and exceeds ``above``."""
        for total in range(room, max(above, 1), -1):
            pairs = self.mask & (self.mirror >> (self.size - total))
            half, odd = divmod(total, 2)
            if not odd and len(self.rows[half]) == 1:
                pairs &= ~(1 << half)
            if pairs:
                a = pairs.bit_length() - 1
                return a, total - a
        return None


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece.

    A sequence takes the longest piece left and whatever still fits, longest
    first.  While room remains, its smallest piece goes back if two others fill
    the widened gap more tightly.
    """
    shelf = _Shelf(lengths, size)
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while shelf.mask:
        room, held = size, []
        while n := shelf.largest(room):
            held.append((n, shelf.take(n)))
            room -= n
        while room and len(held) > 1 and (two := shelf.best_two(room + held[-1][0], held[-1][0])):
            n, row = held.pop()
            held += [(k, shelf.take(k)) for k in two]
            shelf.put(n, row)
            room += n - sum(two)
            held.sort(reverse=True)
        at = 0
        for n, row in held:
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, ranks_file: str | None = None, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and ids if asked for.

    ``ranks_file`` is a byte-level BPE vocabulary; by default the one in the
    folder that TOKENIZER_DIR names.  Null and empty texts are one end token; repeated rows are
    packed each; an empty table gives an empty result; extra columns are
    ignored.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(docs.sparkSession, token_pieces(docs, ranks_file, size, id_col, text_col, with_ids), "token-pieces")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            sequence, offset = pack(np.concatenate([b.column("length").to_numpy() for b in held]), size)
            sequence += TaskContext.get().partitionId() << 40
            at = 0
            for b in held:
                to = at + b.num_rows
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sequence[at:to]), pa.array(offset[at:to])],
                                                 names=[*b.schema.names, "sequence_id", "offset"])
                at = to

    groups = -(-pieces.count() // (GROUP_PIECES_WITH_IDS if with_ids else GROUP_PIECES)) or 1
    schema = PIECES_SCHEMA + ", ids array<int>" * with_ids + ", sequence_id long, offset long"
    return pieces.repartition(groups).mapInArrow(packed, schema)
