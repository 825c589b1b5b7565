"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Each token covers a range of a text's bytes. An as-of merge, keyed by document, finds for each token's
start the token of the other side that covers it. Both directions together are all overlaps. Where two
overlapping tokens end at the same byte, they are linked, and a group ends: between two such places, the
tokens of both sides spell the same bytes.

The links of all documents are counted by pair of ids. One of two tokens that end together ends with the
other's bytes, so a pair is a token and one of its endings: there are no more pairs than the tokens of
both vocabularies have bytes, about half a million here, however large the corpus. That table can be
sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import cut, packed, stored

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 19  # of texts aligned at a time
LONG_CHARS = 100_000
# How byte-level BPE cuts a text into words before it merges their bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "n_first int, n_second int, n_groups int, groups string, links array<bigint>"


def _byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A tokenizer, with the bytes of each token and the ways it is written in a list of groups."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.written = {mark: np.array([f"{mark}{i}" for i in range(len(tokens))], object) for mark in (",", ";", "|")}

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a leading space; none where they do not spell it."""
        found = []
        for text, ids in zip(texts, self.encode(texts), strict=True):
            spelled = b"".join(map(self.tokens.__getitem__, ids)) == f" {text}".encode()
            found.append(np.array(ids if spelled else [], np.int64))
        return found


@lru_cache(1)
def encoders(first: str, second: bytes) -> tuple[Encoder, Encoder]:
    """The encoders of this task's process: a byte-level BPE file and a SentencePiece model."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    bpe = Tokenizer.from_str(first)
    bpe.encode_special_tokens = True  # their names in a text are plain text
    alphabet = _byte_alphabet()
    own = [bytes(alphabet[c] for c in bpe.id_to_token(i)) for i in range(bpe.get_vocab_size())]
    ranks = {token: i for i, token in enumerate(own) if i not in bpe.get_added_tokens_decoder()}
    # The same merges in a library that is several times faster, but fails on very long runs of white space.
    fast = Encoding("plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) < LONG_CHARS:
            return fast.encode_ordinary(f" {text}")
        return bpe.encode(f" {text}", add_special_tokens=False).ids

    pieces = SentencePieceProcessor(model_proto=second)
    byte = re.compile("<0x([0-9A-F]{2})>")
    spell = lambda piece: bytes.fromhex(m[1]) if (m := byte.fullmatch(piece)) else piece.replace("▁", " ").encode()
    other = [spell(pieces.id_to_piece(i)) for i in range(len(pieces))]
    return Encoder(lambda texts: map(encode, texts), own), Encoder(lambda texts: pieces.encode(texts, num_threads=1), other)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """All (first, second) tokens that share bytes, each once.

    Both tables have doc, start and a token's number, counted from 0, in a column named like the table. Starts
    ascend over the whole table, and both sides of a document start at the same byte.
    """
    ahead = pd.merge_asof(first, second.assign(begin=second["start"]), on="start", by="doc")
    found = np.zeros(len(second), bool)  # tokens that start together have found each other already
    found[ahead["second"].to_numpy()[(ahead["begin"] == ahead["start"]).to_numpy()]] = True
    back = pd.merge_asof(second[~found], first, on="start", by="doc")
    return pd.concat([ahead[["first", "second"]], back[["first", "second"]]], ignore_index=True)


def align(texts: list[str | None], first: Encoder, second: Encoder) -> list[tuple[int, int, int, str, np.ndarray]]:
    """For each text its numbers of tokens and groups, the groups as text, and its links.

    Groups are written ``a1,a2|b1;a3|b2,b3``. A link is a pair of ids as one number, with the second one in
    its lower 32 bits. A text that is missing, empty or not spelled by the tokens of both sides has no tokens.
    """
    given = [t or "" for t in texts]
    held = [i for i, t in enumerate(given) if t]
    ids = [side.of([given[i] for i in held]) for side in (first, second)]
    spelled = [k for k in range(len(held)) if len(ids[0][k]) and len(ids[1][k])]
    out: list[tuple] = [(0, 0, 0, "", np.zeros(0, np.int64))] * len(texts)
    if not spelled:
        return out

    tokens, ends, counts, tables = [], [], [], []
    for name, side, own in zip(("first", "second"), (first, second), ids, strict=True):
        counts.append(np.array([len(own[k]) for k in spelled]))
        tokens.append(np.concatenate([own[k] for k in spelled]))
        ends.append(np.cumsum(side.sizes[tokens[-1]]))
        tables.append(pd.DataFrame({"doc": np.repeat(np.arange(len(spelled)), counts[-1]), "start": ends[-1] - side.sizes[tokens[-1]],
                                    name: np.arange(len(tokens[-1]))}))
    both = overlaps(*tables)
    left, right = both["first"].to_numpy(), both["second"].to_numpy()
    together = ends[0][left] == ends[1][right]
    left, right = np.sort(left[together]), np.sort(right[together])  # the last tokens of each group
    links = tokens[0][left] << 32 | tokens[1][right]

    # Each token's place in the text of all groups, with the mark that stands before it.
    starts = [np.concatenate([[0], last[:-1] + 1]) for last in (left, right)]
    stops = [np.cumsum(c) for c in counts]
    written = np.empty(len(tokens[0]) + len(tokens[1]), object)
    for side, own, begins, before, last, mark in (
            (first, tokens[0], starts[0], starts[1], left, ";"), (second, tokens[1], starts[1], left + 1, right, "|")):
        size = last + 1 - begins
        place = np.arange(len(own)) + np.repeat(before, size)
        written[place] = side.written[","][own]
        written[place[begins]] = side.written[mark][own[begins]]
    cuts = np.searchsorted(left, stops[0])  # the groups before the end of each document
    at = group = 0
    for k, (a, b, last) in enumerate(zip(*counts, cuts, strict=True)):
        text = "".join(written[at:at + a + b].tolist())[1:]
        out[held[spelled[k]]] = int(a), int(b), int(last - group), text, links[group:last]
        at, group = at + a + b, last
    return out


def align_documents(
    documents: DataFrame, *, text_col: str = "text", tokenizers: str | None = None, digest: bool = False
) -> DataFrame:
    """(row, aligned) for each document: itself, and n_first, n_second, n_groups, groups and links.

    ``tokenizers`` is the folder of the vocabulary files, by default that of TOKENIZER_DIR; only the driver
    reads it. Groups and links are those of ``align``; with ``digest``, groups are given by the SHA-256 of
    their text. Documents without tokens have zeros, an empty string (also with ``digest``) and no links.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST), encoding="utf-8") as a, open(os.path.join(folder, SECOND), "rb") as b:
        files = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    @F.pandas_udf(_ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sides = encoders(*files.value)
        for texts in batches:
            # Long texts make small chunks, so that the tables of tokens stay small.
            chunks = np.cumsum([len(t or "") for t in texts]) // CHUNK_CHARS
            for _, chunk in texts.groupby(chunks):
                rows = align(chunk.tolist(), *sides)
                if digest:
                    rows = [(a, b, n, text and hashlib.sha256(text.encode()).hexdigest(), links) for a, b, n, text, links in rows]
                yield pd.DataFrame(rows, columns=["n_first", "n_second", "n_groups", "groups", "links"])

    return packed(documents).withColumn("aligned", aligned(F.col(f"row.`{text_col}`")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``aligned`` n_best and count_sum, from its ``links``.

    A pair's count is the number of its links in all rows. ``count_sum`` adds up the counts of a row's
    links; ``n_best`` is how many of them have the highest count of any pair with their second token. The
    table is first written to the shared checkpoint folder. Results are joined to its rows, so columns that
    are not needed, such as ``links``, are best left out of what follows.
    """
    rows = stored(packed(aligned).withColumn("number", F.monotonically_increasing_id()))
    links = rows.select("number", F.explode("row.links").alias("link"))
    pairs = links.groupBy("link").agg(F.count("*").alias("count"))
    pairs = cut(pairs.withColumn("second", F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))))
    highest = pairs.groupBy("second").agg(F.max("count").alias("highest"))
    best = (F.col("count") == F.col("highest")).cast("long").alias("best")
    known = F.broadcast(pairs.join(highest, "second").select("link", "count", best))  # bounded by the vocabularies, see above
    # Links stay in Spark, which takes them one by one; Python would get those of thousands of rows at once.
    weights = links.join(known, "link").groupBy("number").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    or_zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return rows.join(weights, "number", "left").select("row.*", *or_zero)
