"""Aligned tokens against a comparison of byte ranges, token by token."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagledger.llm import queries, token_alignment
from tests.llm import brute

TEXTS = [
    "The quick brown fox, jumps\nover 12345 lazy dogs.", "Grüße aus Köln \U0001F600\U0001F680 你好", None, "", " ", "  two  spaces ", "x",
    "a▁b is not spelled by pieces", "<s> <|endoftext|> </s> <unk>", "tab\there\r\n\x00", "é ﬁ  ", "word " * 3000,
    "The quick brown fox", "z" * 5000, "The quick brown fox",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/{token_alignment.FIRST}")
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=f"{folder}/{token_alignment.SECOND}")


def _ends(tokens, spell):
    """(id, end) of each token and the bytes of all."""
    out, data = [], b""
    for token in tokens:
        data += spell(token)
        out.append((token, len(data)))
    return out, data


def _plain(text, bpe, pieces):
    """(groups, linked pairs) of a text."""
    if not text:
        return [], []
    whole = f" {text}".encode()
    encoded = bpe.encode(f" {text}", add_special_tokens=False)
    # A token's bytes from its characters, where these are whole; the rest from the vocabulary's own decoder.
    decode = {c: b for c, b in token_alignment._byte_alphabet().items()}
    first, data = _ends(encoded.ids, lambda i: bytes(decode[c] for c in bpe.id_to_token(i)))
    spell = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    second, other = _ends(pieces.encode(text), spell)
    if data != whole or other != whole:
        return [], []
    links = [(a, b) for a, i in first for b, j in second if i == j] if len(first) < 2000 else None
    groups, start = [], 0
    for end in sorted({e for _, e in first} & {e for _, e in second}):
        groups.append("|".join(",".join(str(t) for t, e in side if start < e <= end) for side in (first, second)))
        start = end
    return groups, links


def test_alphabet_covers_all_bytes(tokenizers):
    assert sorted(token_alignment._byte_alphabet().values()) == list(range(256))
    assert tokenizers[0].decode(tokenizers[0].encode("é\x00\n").ids) == "é\x00\n"


def test_both_libraries_encode_alike(tokenizers):
    """Texts of any length, whichever library encodes them, and every character between letters, digits and signs."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{token_alignment.FIRST}", encoding="utf-8") as a, open(f"{folder}/{token_alignment.SECOND}", "rb") as b:
        first, _ = token_alignment.encoders(a.read(), b.read())
    chars = [chr(c) for c in [*range(1, 0x3000), *range(0x1F000, 0x1FB00)]]
    texts = ["".join(f"ab{c}ing 12{c}34 !!{c}..  {c} x" for c in chars[i:i + 500]) for i in range(0, len(chars), 500)]
    texts += [" " * 1_200_000, "\n" * 99_999 + "a", "don't" * 30_000]
    plain = [e.ids for e in tokenizers[0].encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in first.of(texts)] == plain


def test_query_equals_a_comparison_of_byte_ranges(spark, scratch, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 50)
    texts = [t if t is None else t[:3000] for t in TEXTS]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.aligned_tokens(spark, scratch).collect()}
    plain = {i: _plain(text, *tokenizers) for i, text in rows}
    counts = Counter(pair for _, links in plain.values() for pair in links)
    best = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    for i, (groups, links) in plain.items():
        r = got[i]
        assert r.groups_sha256 == (brute.sha256(";".join(groups)) if groups else "")
        assert (r.n_groups, r.n_links, r.count_sum) == (len(groups), len(links), sum(counts[p] for p in links))
        assert r.n_best == sum(counts[p] == best[p[1]] for p in links)
        assert r.n_a == sum(len(g.split("|")[0].split(",")) for g in groups) and r.n_b == sum(len(g.split("|")[1].split(",")) for g in groups)
    assert not got[7].n_a and got[8].n_a and got[0].n_groups > 5


def test_groups_spell_the_text(spark, tokenizers):
    table = spark.createDataFrame([(t, "clash") for t in TEXTS], "text string, aligned string")
    bpe, _ = tokenizers
    for r in token_alignment.align_documents(table).collect():
        tokens = [int(t) for g in r.aligned.groups.split(";") if g for t in g.split("|")[0].split(",")]
        assert r.row.aligned == "clash" and bpe.decode(tokens) == (f" {r.row.text}" if tokens else "")
        assert bool(tokens) == (bool(r.row.text) and "▁" not in r.row.text)
    assert token_alignment.weigh_links(token_alignment.align_documents(table.limit(0)).select("aligned.*")).count() == 0


def test_links_are_weighed_without_python(spark, capsys):
    """Rows may hold thousands of links; batches of such rows would fill the memory of a task."""
    often, once = 1 << 32 | 9, 2 << 32 | 9
    rows = [(1, [often, often, once]), (2, [often]), (2, [often]), (3, [])]
    weighed = token_alignment.weigh_links(spark.createDataFrame(rows, "number int, links array<bigint>"))
    assert sorted(map(tuple, weighed.drop("links").collect())) == [(1, 2, 9), (2, 1, 4), (2, 1, 4), (3, 0, 0)]
    weighed.explain()
    assert "Python" not in capsys.readouterr().out
