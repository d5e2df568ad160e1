"""Adds up the counts of keys that many blocks share, and tells each block the totals of its own.

No machine holds all keys, and were each block to ask the holder of each range
of keys, the questions would grow with the square of the blocks.  So questions
take several steps.  In each, a node takes the sorted keys of a few nodes below
it, adds up equal ones and splits its range of keys among as many nodes above.
Every node handles about as many keys as a block and sends at most ``FAN``
rows, so rows grow in proportion to the blocks, times the steps.  Totals come
back the same way: a node remembers, a bit for each key, which ones each node
below asked for, and answers with numbers alone, in the order of those keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes that a node sends to, at most.
FAN = 128
#: A row for the node ``node`` of step ``level``, from its neighbour number ``place``: keys and counts on the way up,
#: counts alone on the way down, or ``asked``, the bits that the node keeps for itself.
ROW = pa.schema([("level", pa.int32()), ("node", pa.int64()), ("place", pa.int32()), ("keys", pa.binary()),
                 ("counts", pa.binary()), ("asked", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())])
ROW_SCHEMA = "level int, node long, place int, keys binary, counts binary, asked binary, tokens long, types long"


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, each of their bytes' places compressed apart; small numbers take little room."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    parts = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in planes]
    return np.array([len(numbers), *map(len, parts)], np.int64).tobytes() + b"".join(parts)


def unpacked(data: bytes) -> np.ndarray:
    n, *sizes = np.frombuffer(data, np.int64, 9).tolist()
    ends = np.cumsum([72, *sizes]).tolist()
    planes = [np.frombuffer(pa.decompress(data[a:b], n, "zstd"), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
    return np.column_stack(planes).view(np.uint64).ravel()


def _packed_bits(bits: np.ndarray) -> bytes:
    return pa.compress(np.packbits(bits).tobytes(), "zstd", asbytes=True)


def _unpacked_bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(pa.decompress(data, (n + 7) // 8, "zstd"), np.uint8), count=n).astype(bool)


def _rows(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist([{name: row.get(name) for name in ROW.names} for row in rows], ROW)


class CountExchange:
    def __init__(self, blocks: int):
        self.levels = 2  # also for few blocks, so that small tables take the way of large ones
        while FAN ** self.levels < blocks:
            self.levels += 1
        self.fan = next(n for n in range(1, FAN + 1) if n ** self.levels >= blocks)

    def questions(self, block: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """A block's distinct sorted keys and their counts, as rows for ``totals``."""
        return _rows(self._upwards(0, block, keys, counts))

    def _upwards(self, level: int, node: int, keys: np.ndarray, counts: np.ndarray) -> list[dict]:
        """Rows that take a node's distinct sorted keys one step up, a range of them to each node."""
        group, own = divmod(node, self.fan ** level)
        first, ranges = own * self.fan, self.fan ** (level + 1)
        limits = np.array([(first + i) * 2 ** 64 // ranges for i in range(1, self.fan)], np.uint64)
        cuts = [0, *np.searchsorted(keys, limits), len(keys)]
        above = group // self.fan * ranges + first
        return [{"level": level + 1, "node": above + i, "place": group % self.fan,
                 "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": packed(counts[a:b])}
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]

    def _answers(self, level: int, node: int, totals: np.ndarray, asked: dict[int, np.ndarray],
                 tokens: int, types: int) -> pa.Table:
        """Rows that take a node's totals one step down, to each node those that it asked for."""
        group, own = divmod(node, self.fan ** level)
        below = self.fan ** (level - 1)
        rows = [{"level": level - 1, "node": (group * self.fan + child) * below + own // self.fan, "place": own % self.fan,
                 "counts": packed(totals[bits])} for child, bits in asked.items()]
        rows[0] |= {"tokens": tokens, "types": types}
        return _rows(rows)

    def _up(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def add_up(rows: pa.Table) -> pa.Table:
            if rows.column("level")[0].as_py() < level:
                return rows
            node, children = rows.column("node")[0].as_py(), rows.column("place").to_pylist()
            keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows.column("keys").to_pylist()]
            counts = np.concatenate([unpacked(c) for c in rows.column("counts").to_pylist()])
            every, where = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(where, counts.astype(float), len(every)).astype(np.uint64)
            asked = {}
            for child, places in zip(children, np.split(where, np.cumsum([len(k) for k in keys])[:-1])):
                asked[child] = np.zeros(len(every), bool)
                asked[child][places] = True
            if level == self.levels:
                words = totals[(every & np.uint64(1)) == 0]
                return self._answers(level, node, totals, asked, int(words.sum()), int((words > 0).sum()))
            return _rows([{"level": level, "node": node, "place": child, "asked": _packed_bits(bits)}
                          for child, bits in asked.items()] + self._upwards(level, node, every, totals))
        return add_up

    def _down(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def tell(rows: pa.Table) -> pa.Table:
            if rows.column("level")[0].as_py() < level:
                return rows
            kept, told = [], []
            for row in rows.to_pylist():
                (kept if row["counts"] is None else told).append(row)
            totals = np.concatenate([unpacked(r["counts"]) for r in sorted(told, key=lambda r: r["place"])])
            asked = {r["place"]: _unpacked_bits(r["asked"], len(totals)) for r in kept}
            return self._answers(level, rows.column("node")[0].as_py(), totals, asked,
                                 sum(r["tokens"] or 0 for r in told), sum(r["types"] or 0 for r in told))
        return tell

    def totals(self, questions: DataFrame) -> DataFrame:
        """The answers to all blocks' ``questions``: block, place, totals, tokens, types.

        A block's totals, joined by place, follow its sorted keys.  ``tokens``
        and ``types`` add up over all rows to the total of all even keys and
        the number of those with a count.
        """
        rows = questions
        for level in range(1, self.levels + 1):
            rows = rows.groupBy("level", "node").applyInArrow(self._up(level), ROW_SCHEMA)
        for level in range(self.levels - 1, 0, -1):
            rows = rows.groupBy("level", "node").applyInArrow(self._down(level), ROW_SCHEMA)
        return rows.select(F.col("node").cast("int").alias("block"), "place", F.col("counts").alias("totals"),
                           "tokens", "types")
