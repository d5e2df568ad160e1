"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch that are new to a worker are laid end to end and indexed
by a suffix array.  A binary search of every piece of the vocabulary gives the
range of places where it occurs.  These occurrences are edges between places;
sorted by their end, they are relaxed in order: a place is reached by the one
edge whose piece the model would leave beside the piece before it.  That gives
the model's own byte-pair encoding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import id_and_text, text_slices

SPACE = "▁"
#: Characters of the words whose ids a worker remembers.
REMEMBERED_CHARS = 10_000_000
SLICE_BYTES = 2 << 20
#: A character that no piece holds, which is written as its bytes, and the place before a word.
NO_PIECE, NOTHING = -1, -2


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``codes`` in the order of the ``depth`` codes from there on."""
    _, rank = np.unique(codes, return_inverse=True)
    rank = rank + 1
    bits = int(rank.max()).bit_length()
    per_key = 62 // bits
    key = np.zeros(len(codes), np.int64)
    padded = np.append(rank, np.zeros(per_key, np.int64))
    for k in range(per_key):
        key = key << bits | padded[k:k + len(codes)]
    order, known = np.argsort(key, kind="stable"), per_key
    while known < depth:
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.cumsum(np.append(1, np.diff(key[order]) != 0))
        key = rank * (len(codes) + 1)
        key[:-known] += rank[known:]
        order, known = np.argsort(key, kind="stable"), known * 2
    return order


class Pieces:
    """A byte-pair model's vocabulary and the words encoded with it so far."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: model.id_to_piece(i) for i in ids if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.written = [self.text.get(i, "").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.id = {p: i for i, p in self.text.items()}
        self.score = {p: model.get_score(i) for p, i in self.id.items()}
        self.ids = np.array(sorted(self.text))
        self.lengths = np.array([len(self.text[i]) for i in self.ids.tolist()])
        self.codes = np.zeros((len(self.ids), self.lengths.max()), np.uint32)
        for row, i in enumerate(self.ids.tolist()):
            self.codes[row, :self.lengths[row]] = [ord(c) for c in self.text[i]]
        self._build_merges()
        self.known = np.array([-1]), np.array([True])
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def _build_merges(self) -> None:
        """The two parts that each piece was last merged from, worked out from the shortest pieces up.

        Pieces are numbered in the order in which the model merges them,
        single characters first; these are their own parts.
        """
        ordered = sorted(self.id, key=lambda p: (len(p) > 1, -self.score[p]))
        number = {p: n for n, p in enumerate(ordered)}
        self.number = np.zeros(self.ids[-1] + 1, np.int64)
        self.number[[self.id[p] for p in ordered]] = np.arange(len(ordered))
        splits = np.array([(number[p[:k]], number[p[k:]], n, len(p)) for n, p in enumerate(ordered)
                           for k in range(1, len(p)) if p[:k] in number and p[k:] in number])
        keys = splits[:, 0] * len(ordered) + splits[:, 1]
        order = np.argsort(keys)
        self.pairs, self.pair_gives = keys[order], splits[order, 2]
        self.parts = np.repeat(np.arange(len(ordered))[:, None], 2, axis=1)
        self.whole = np.array([len(p) == 1 for p in ordered])
        for length in range(2, self.lengths.max() + 1):
            first, second, piece, _ = splits[splits[:, 3] == length].T
            fits = self.whole[first] & self.whole[second] & self.unmerged(first, second, piece)
            self.parts[piece[fits]] = np.stack([first[fits], second[fits]], axis=1)
            self.whole[piece[fits]] = True

    def unmerged(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether no merge before ``limit`` joins each two neighbours or parts of them.

        Merges are taken back one by one, the latest first.  If the parts then
        side by side form a piece that comes before the merge just taken back,
        the model would have joined these instead.
        """
        apart, rows = np.ones(len(first), bool), np.arange(len(first))
        while len(rows):
            key = first * len(self.parts) + second
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = (self.pairs[at] == key) & (self.pair_gives[at] < limit)
            apart[rows[joined]] = False
            left, right = self.parts[first, 1], self.parts[second, 0]
            back = np.where(left == first, False, (first > second) | (right == second))
            more = ~joined & (back | (right != second))
            limit = np.where(back, first, second + 1)[more]  # of equal merges the left one comes first
            first, second = np.where(back, left, first)[more], np.where(back, second, right)[more]
            rows = rows[more]
        return apart

    def stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the model leaves each pair of pieces as it is; each pair is worked out once."""
        keys = (before + 2) * (self.ids[-1] + 2) + after + 1
        known, answers = self.known
        near = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        new = np.unique(keys[known[near] != keys])
        if len(new):
            a, b = np.divmod(new, self.ids[-1] + 2)
            a, b = a - 2, b - 1
            fresh = (b == NO_PIECE) | self.whole[self.number[b]]
            both = np.flatnonzero(fresh & (a >= 0) & (b >= 0))
            pair = self.number[a[both]], self.number[b[both]]
            fresh[both] = self.unmerged(*pair, np.full(len(both), len(self.parts)))
            at = np.searchsorted(known, new)
            self.known = known, answers = np.insert(known, at, new), np.insert(answers, at, fresh)
        return answers[np.searchsorted(known, keys)]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) wherever a piece occurs in ``codes``."""
        order = suffix_array(codes, self.codes.shape[1])
        padded = np.append(codes, np.zeros(self.codes.shape[1], codes.dtype))
        bounds = []
        for after in (False, True):
            low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(codes))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                there = padded[order[np.minimum(middle, len(codes) - 1)][:, None] + np.arange(self.codes.shape[1])]
                differs = (there != self.codes) & (np.arange(self.codes.shape[1]) < self.lengths[:, None])
                first = differs.argmax(axis=1)[:, None]
                below = np.where(differs.any(axis=1), np.take_along_axis(there, first, 1)[:, 0]
                                 < np.take_along_axis(self.codes, first, 1)[:, 0], after)
                low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
            bounds.append(low)
        counts = bounds[1] - bounds[0]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = order[np.repeat(bounds[0], counts) + within]
        return starts, starts + np.repeat(self.lengths, counts), np.repeat(self.ids, counts)

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` together and remember their ids."""
        text = "\0".join(words)
        self.remembered += len(text)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(w) for w in words])
        firsts = np.cumsum(sizes + 1) - sizes - 1
        starts, ends, pieces = self.occurrences(codes)
        covered = np.zeros(len(codes), bool)
        covered[starts[ends == starts + 1]] = True
        bare = np.flatnonzero(~covered)
        starts, ends, pieces = (np.concatenate([x, y]) for x, y in (
            (starts, bare), (ends, bare + 1), (pieces, np.full(len(bare), NO_PIECE))))
        depth = ends - np.repeat(firsts, sizes + 1)[:len(codes)][starts]
        order = np.argsort(depth, kind="stable")
        starts, ends, pieces = starts[order], ends[order], pieces[order]
        reached, came_from = np.full(len(codes) + 1, NOTHING), np.zeros(len(codes) + 1, np.int64)
        steps = np.append(np.flatnonzero(np.diff(depth[order], prepend=0)), len(order))
        inner = np.ones(len(codes) + 1, bool)
        inner[firsts] = False
        for a, b in zip(steps[:-1], steps[1:]):
            s, e, p = starts[a:b], ends[a:b], pieces[a:b]
            fits = self.stay_apart(np.where(inner[s], reached[s], NOTHING), p)
            reached[e[fits]], came_from[e[fits]] = p[fits], s[fits]
        reached, came_from = reached.tolist(), came_from.tolist()
        for word, first, size in zip(words, firsts.tolist(), sizes.tolist()):
            ids, at = [], first + size
            while at > first:
                piece, start = reached[at], came_from[at]
                if piece == NO_PIECE:
                    ids.extend(self.bytes[b] for b in reversed(text[start].encode()))
                else:
                    ids.append(piece)
                at = start
            self.words[word] = array("i", ids[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        if self.remembered > REMEMBERED_CHARS:
            self.words.clear()
            self.remembered = 0
        split = [_words(t) for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _words(text: str) -> list[str]:
    """Runs of the escaped text from one group of spaces to the next; no piece reaches across."""
    if not text:
        return []
    words, spaces = [], SPACE
    for part in text.replace(SPACE, " ").split(" "):
        if part:
            words.append(spaces + part)
            spaces = SPACE
        else:
            spaces += SPACE
    return words + [spaces[:-1]] if len(spaces) > 1 else words


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids and round_trip, which says that the ids decode to the text.

    ``model_file`` is a SentencePiece byte-pair model; by default the one in
    the folder that TOKENIZER_DIR names.  Null and empty texts have no ids;
    repeated rows get equal rows; an empty table gives an empty result; extra
    columns are ignored.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            ids = pieces.encode(texts)
            same = [pieces.decode(i.tolist()) == t.replace(SPACE, " ") for i, t in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(same)],
                names=["doc_id", "ids", "round_trip"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encoded, "doc_id long, ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                     ids_col: str = "ids") -> DataFrame:
    """doc_id and text of each row's ids; the other way round from ``encode_documents``.

    Null and empty lists give an empty text, and null ids are skipped.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in batches:
            texts = [pieces.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    rows = encoded.select(encoded[id_col].cast("long").alias("doc_id"), F.coalesce(
        F.array_compact(encoded[ids_col]), F.array()).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decoded, "doc_id long, text string")
