"""The corpus operators applied to the tables of one folder, each as one query.

Every function takes the session and the folder that holds ``documents``, ``pages``, ``benchmark``
and ``labels`` as Parquet, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.llm import (
    block_names,
    decontamination,
    external_shuffle,
    licenses,
    line_dedup,
    manifest,
    mixing,
    personal_data,
    quality,
    secrets,
    token_alignment,
    warc,
)
from tagledger.llm.common import shared_folder

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return block_names.exact_duplicates(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document after shuffling all of them into ``SHARDS`` shards."""
    target = shared_folder(spark, "shards")
    schema = external_shuffle.write_shards(_table(spark, folder, "documents"), target, SHARDS)
    text = F.col("row.text")
    key = F.coalesce(F.col("row.doc_id").cast("string"), F.xxhash64(text).cast("string"))
    return external_shuffle.read_shards(spark, target, schema).select(
        F.col("row.doc_id").alias("doc_id"),
        external_shuffle.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        external_shuffle.shard_of(key, SHARDS + 1).alias("grown_shard"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    phrases = F.col("phrases")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["at"]).cast("long").alias("first_word"),
        F.array_max(phrases["at"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases["label"])), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and which items those are."""
    marked = decontamination.mark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.col("marks.items")
    return marked.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("marks.n_words").cast("long").alias("n_words"),
        decontamination.hit_words().cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines found in ten or more documents are gone."""
    kept = line_dedup.drop_frequent_lines(_table(spark, folder, "documents"))
    return kept.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("lines.n_lines").cast("long").alias("n_lines"),
        F.col("lines.n_dropped").cast("long").alias("n_dropped"),
        F.sha2("lines.text", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it is read back from the WARC archives it was written to."""
    found = warc.archive_and_read(_table(spark, folder, "pages"), with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chances that each document is junk or toxic, and whether it is kept."""
    documents = _table(spark, folder, "documents")
    judged = quality.judge(documents, quality.fit_classifier(documents, _table(spark, folder, "labels")))
    return judged.select(F.col("id").alias("doc_id"), "junk", "toxic", "keep")


def _listed(spans) -> Column:
    """Spans as text: kind, start and stop of each."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in each document, and what labelers agree on besides."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: ~s["kind"].isin(*personal_data.GUESSED))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, by pattern and by the trained field."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, checked against a copy that may have been tampered with.

    The copy of every document whose id has an even CRC-32 has lost its line breaks. Its digest and the
    original proof give another root, unless its text had none.
    """
    documents = _table(spark, folder, "documents")
    digest = lambda text: manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, digest(F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = documents.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.unhex(received).alias("received"))
    root = manifest.folded(F.coalesce(F.lower(F.hex("row.received")), F.col("leaf")), F.col("steps"))
    return manifest.build(leaves).select(
        F.col("row.doc_id").alias("doc_id"), "leaf", "subroot", "root",
        manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_documents(texts, digest=True).select("row.doc_id", "aligned.*")
    long = lambda column, name: F.col(column).cast("long").alias(name)
    return token_alignment.weigh_links(aligned.withColumn("n_links", F.size("links"))).select(
        "doc_id", long("n_first", "n_a"), long("n_second", "n_b"), long("n_groups", "n_groups"),
        long("n_links", "n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
