"""The manifest of a dataset against a plain computation of its trees."""

import random

import pytest
from pyspark.sql import functions as F

from tagledger.llm import manifest, queries
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _rows():
    rng = random.Random(2)
    sources = [None, "", "a", "b", "é", "z", "one"]
    rows = []
    for i in rng.sample(range(-50, 10_000), 300):
        text = rng.choice([None, "", "plain", "two\nlines", "été\n\n" * 50])
        rows.append((i, text, rng.choice(["en", None]), rng.choice(sources[:-1] + ["a"] * 9), rng.choice([None, 5])))
    return [*rows, (10_001, "alone\n", "en", "one", 6)]


@pytest.mark.parametrize("count", [301, 1, 2])
def test_query_equals_a_plain_computation(spark, scratch, count):
    rows = _rows()[-count:]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.manifest_proofs(spark, scratch).collect()}
    root, expected = brute.manifest([(i, source, lang, n, text) for i, text, lang, source, n in rows])
    assert len(got) == count and {r.root for r in got.values()} == {root}
    assert {i: (r.leaf, r.subroot, r.proof_sha256) for i, r in got.items()} == expected
    for i, text, *_ in rows:
        changed = brute.zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")
        assert got[i].verified == (not changed) == (got[i].folded_root == root)


def test_odd_rows_have_a_place_of_their_own(spark):
    """Repeated and missing ids, names that clash with the manifest's own, and a wider fanout."""
    rows = [(None, "a", 1), (None, "a", 2), (7, None, 3), (7, None, 3), (7, "b", 4), *((i, "a", 5) for i in range(40))]
    table = spark.createDataFrame(rows, "doc_id long, source string, tree int").withColumn(
        "leaf", manifest.record_digest(F.col("doc_id"), F.col("tree"))).withColumn("digest", F.lit("clash"))
    for fanout in (2, 5):
        built = manifest.build(table, fanout=fanout).withColumn("again", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
        assert len(built) == len(rows) and len({r.root for r in built}) == 1
        assert all(r.again == r.root and r.row.digest == "clash" for r in built)
        other = manifest.build(table.orderBy(F.rand(3)).repartition(3), fanout=fanout).first().root
        assert other == built[0].root
    assert manifest.build(table.where("false")).count() == 0
