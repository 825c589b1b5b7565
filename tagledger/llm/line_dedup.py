"""Drop lines that stand in many documents: menus, notices and other boilerplate.

The documents that hold a line are counted with a grouped count of 128-bit line hashes. The lines
found in enough documents go into an index of shards. Each shard is a minimal perfect hash (levels
of bit arrays; a key's rank among the set bits is its slot) over compact arrays: a 64-bit fingerprint
and the count of each line. Documents then look their lines up in these arrays, and no line is
joined. Tasks read the shards from the shared folder as they need them and keep at most
``CACHED_SHARDS`` in memory.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import cut, packed, shared_folder
from tagledger.llm.storage import NewFile, opened

LEAST_DOCUMENTS = 10
SHARD_LINES = 500_000
CACHED_SHARDS = 16
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends and with A-Z lower-cased."""
    return line.strip(_SPACE).lower()


def _hash(key: bytes) -> tuple[int, int]:
    digest = xxhash.xxh3_128_intdigest(key)
    return digest >> 64, digest & 0xFFFFFFFFFFFFFFFF


def _mixed(keys: np.ndarray, prints: np.ndarray, level: int) -> np.ndarray:
    """Another hash of each (key, fingerprint) for each level."""
    x = (keys + np.uint64(level)) ^ (prints * np.uint64(0x9E3779B97F4A7C15 + 2 * level))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class LineIndex:
    """A minimal perfect hash over distinct line hashes, with a fingerprint and a count for each."""

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, counts: np.ndarray):
        self.levels, self.prints, self.counts = levels, prints, counts
        self.ranks, below = [], 0
        for bits in levels:
            self.ranks.append(below + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]))
            below = int(self.ranks[-1][-1])

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray, counts: np.ndarray) -> LineIndex:
        """The lines are distinct. Those that share a bit of a level go on to the next one."""
        levels, left = [], np.arange(len(keys))
        while len(left):
            size = 8 * max(8, math.ceil(len(left) * 2 / 8))
            at = (_mixed(keys[left], prints[left], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        index = cls(levels, np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64))
        slots = index.slots(keys, prints)
        index.prints[slots], index.counts[slots] = prints, counts
        return index

    def slots(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The slot of each line; -1, or any slot, for a line that is not in the index."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = (_mixed(keys[open_], prints[open_], level) % np.uint64(8 * len(bits))).astype(np.int64)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            held = (bits[byte] >> bit) & 1 == 1
            before = np.bitwise_count(bits[byte] & ((np.uint16(1) << bit) - 1).astype(np.uint8))
            out[open_[held]] = (ranks[byte] + before)[held]
            open_ = open_[~held]
        return out

    def count(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """How many documents hold each line; 0 for lines that are not in the index."""
        slots = self.slots(keys, prints)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == prints[known]
        return np.where(known, self.counts[np.maximum(slots, 0)], 0)

    def save(self, path: str) -> None:
        data = io.BytesIO()
        np.savez(data, prints=self.prints, counts=self.counts, **{f"level{i}": x for i, x in enumerate(self.levels)})
        with NewFile(path) as out:
            out.write(data.getvalue())

    @classmethod
    def load(cls, path: str) -> LineIndex:
        store, name = opened(path)
        with store.open_input_stream(name, compression=None) as file:
            data = np.load(io.BytesIO(file.read()))
        return cls([data[f"level{i}"] for i in range(len(data) - 2)], data["prints"], data["counts"])


def _line_hashes(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        keys = {line_key(line) for line in (text or "").encode().split(b"\n")} - {b""}
        pairs = np.array([_hash(k) for k in keys], np.uint64).reshape(-1, 2).view(np.int64).tolist()
        out.append([{"key": a, "print": b} for a, b in pairs])
    return pd.Series(out, dtype=object)


def build_index(texts: DataFrame, folder: str, least: int = LEAST_DOCUMENTS) -> int:
    """Write the index of lines that at least ``least`` rows of ``texts`` hold; return its shards.

    ``texts`` has ``text``. A line counts once for a row; empty lines are left out.
    """
    hashes = F.pandas_udf(_line_hashes, "array<struct<key:bigint,print:bigint>>")
    lines = texts.select(F.explode(hashes("text")).alias("line")).select("line.key", "line.print")
    frequent = cut(lines.groupBy("key", "print").count().where(F.col("count") >= least))
    shards = math.ceil(frequent.count() / SHARD_LINES)

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        keys, prints = (rows[c].to_numpy().view(np.uint64) for c in ("key", "print"))
        LineIndex.build(keys, prints, rows["count"].to_numpy()).save(f"{folder}/{shard}")
        return pd.DataFrame({"shard": [shard]})

    if shards:
        shard = F.pmod("key", F.lit(shards)).cast("int")
        written = frequent.withColumn("shard", shard).groupBy("shard").applyInPandas(write, "shard int")
        written.count()
    return shards


def drop_frequent_lines(
    documents: DataFrame, *, text_col: str = "text", least: int = LEAST_DOCUMENTS, folder: str | None = None
) -> DataFrame:
    """(row, lines) for each document: the document itself and n_lines, n_dropped and the kept text.

    Lines are compared without white space at their ends and with A-Z lower-cased. Those held by at
    least ``least`` rows lose all their copies. A NULL or empty text is one empty line, which stays, as
    all empty lines do. ``folder`` is where the index is written: a new shared folder by default.
    """
    folder = folder or shared_folder(documents.sparkSession, "lines")
    shards = build_index(documents.select(F.col(text_col).alias("text")), folder, least)

    @F.pandas_udf("n_lines int, n_dropped int, text string")
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        @lru_cache(CACHED_SHARDS)
        def index(shard: int) -> LineIndex | None:
            store, path = opened(f"{folder}/{shard}")
            return LineIndex.load(f"{folder}/{shard}") if store.get_file_info(path).is_file else None

        for texts in batches:
            lines = [(t or "").encode().split(b"\n") for t in texts]
            keys = [line_key(x) for own in lines for x in own]
            hashes = np.array([_hash(k) for k in keys], np.uint64).reshape(-1, 2)
            frequent = np.zeros(len(keys), bool)
            if shards:
                shard = np.mod(hashes[:, 0].astype(np.int64), shards)
                order = np.argsort(shard, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(rows) and (held := index(int(shard[rows[0]]))):
                        frequent[rows] = held.count(hashes[rows, 0], hashes[rows, 1]) >= least
                frequent &= np.array([k != b"" for k in keys], bool)
            out, at = [], 0
            for own in lines:
                gone = frequent[at:at + len(own)]
                at += len(own)
                rest = own if not gone.any() else [x for x, g in zip(own, gone, strict=True) if not g]
                out.append((len(own), int(gone.sum()), b"\n".join(rest).decode()))
            yield pd.DataFrame(out, columns=["n_lines", "n_dropped", "text"])

    return packed(documents).withColumn("lines", kept(F.col(f"row.`{text_col}`")))
