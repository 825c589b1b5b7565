"""Find and remove passages of evaluation benchmarks in training documents.

The windows of the benchmark items are put into a hash set that is broadcast to the tasks. Each task
hashes the windows of its documents with a rolling polynomial over word numbers, looks them up, and
compares the words of every hit with the item's own. A document word is hit when it lies inside any
window of an item.

The set sent at once has a fixed bound on its words. A larger benchmark is taken in several blocks,
each of which marks all documents, with the marks kept in the shared checkpoint folder in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import cut, packed, word_bytes, words

WINDOW = 13
BLOCK_WORDS = 5_000_000  # benchmark words in one broadcast set
LEAST_SHARE = 0.05  # of a document's words, for it to count as contaminated
_MARKS = "n_words int, spans array<struct<start:int,stop:int>>, items array<string>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


class WindowSet:
    """The windows of some benchmark items: their words exactly, and tables that find them fast."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW):
        self.items: dict[bytes, set[str]] = {}
        numbers: dict[bytes, int] = {}
        lengths: dict[int, list[np.ndarray]] = {}
        for name, text in items:
            own = word_bytes(text)
            n = min(window, len(own))
            if not n:
                continue
            row = np.array([numbers.setdefault(w, len(numbers) + 1) for w in own], np.uint64)
            lengths.setdefault(n, []).append(self._hashes(row, n))
            for i in range(len(own) - n + 1):
                self.items.setdefault(b" ".join(own[i:i + n]), set()).add(name)
        self.numbers = numbers
        self.tables = {}
        for n, hashes in lengths.items():
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[np.concatenate(hashes) >> np.uint64(64 - _TABLE_BITS)] = True
            self.tables[n] = table

    @staticmethod
    def _hashes(row: np.ndarray, n: int) -> np.ndarray:
        """The hash of every window of ``n`` word numbers."""
        out = np.zeros(len(row) - n + 1, np.uint64)
        for i in range(n):
            out = out * _BASE + row[i:i + len(out)]
        return out * _BASE

    def find(self, own: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, and the items whose windows occur in ``own``."""
        get = self.numbers.get
        row = np.fromiter((get(w, 0) for w in own), np.uint64, len(own))
        hit, found = [], set()
        for n, table in self.tables.items():
            if len(own) < n:
                continue
            for i in np.flatnonzero(table[self._hashes(row, n) >> np.uint64(64 - _TABLE_BITS)]).tolist():
                names = self.items.get(b" ".join(own[i:i + n]))
                if names:
                    hit.append((i, i + n))
                    found |= names
        return merged(hit), found


def merged(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of the spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _marker(windows) -> Column:
    """A function of text and earlier marks that adds the hits of the broadcast ``windows``."""

    @F.pandas_udf(_MARKS)
    def mark(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = windows.value
        for texts, earlier in batches:
            rows = []
            for text, spans, items in zip(texts, earlier["spans"], earlier["items"], strict=True):
                own = word_bytes(text)
                hit, found = known.find(own)
                if spans is not None and len(spans):
                    hit = merged([*hit, *((s["start"], s["stop"]) for s in spans)])
                    found = found.union(items)
                rows.append((len(own), [{"start": a, "stop": b} for a, b in hit], sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return mark


def mark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """(row, marks) for each document: the document itself and n_words, hit spans and items.

    ``benchmark`` has ``item_col`` and ``text``. An item shorter than ``window`` words is one window;
    one without words matches nothing. Items without an id are named by an empty string, and rows
    that repeat an id count as one item. A NULL text has no words.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.size(words(F.col("text"))))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    marks = F.from_json(F.lit("{}"), _MARKS)
    rows = packed(documents).withColumn("marks", marks)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part], window))
        rows = rows.withColumn("marks", _marker(windows)(F.col(f"row.`{text_col}`"), F.col("marks")))
        if block < blocks - 1:
            rows = cut(rows)
    return rows


def hit_words(marks: str = "marks") -> Column:
    """Number of hit words in a column of marks."""
    return F.aggregate(F.col(f"{marks}.spans"), F.lit(0), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(marks: str = "marks", least_share: float = LEAST_SHARE) -> Column:
    """Whether hit words make up ``least_share`` of the document (compared in whole numbers)."""
    hit = hit_words(marks)
    return (hit > 0) & (hit * round(1 / least_share) >= F.col(f"{marks}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, unchanged and with their own columns."""
    return mark_overlap(documents, benchmark, **options).where(~is_contaminated()).select("row.*")


def cut_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    data, places = text.encode(), []
    lowered, at = data.lower(), 0
    for word in word_bytes(text):
        at = lowered.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    keep, last = [], 0
    for start, stop in spans:
        keep.append(data[last:places[start][0]])
        last = places[stop - 1][1]
    return b"".join([*keep, data[last:]]).decode()


def remove_spans(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """All documents, with the passages of benchmark items cut out of their text."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, marks: pd.DataFrame) -> pd.Series:
        return pd.Series([cut_spans(t, [(s["start"], s["stop"]) for s in spans])
                          for t, spans in zip(texts, marks["spans"], strict=True)], dtype=object)

    marked = mark_overlap(documents, benchmark, text_col=text_col, **options)
    text = cleaned(F.col(f"row.`{text_col}`"), F.col("marks"))
    return marked.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*")
