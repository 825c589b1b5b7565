"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, folder) and returns the documents it keeps; ``folder`` holds the tables
that a stage compares them with (``labels``, ``benchmark``). Results are written between the stages,
so that each reads finished files and a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.llm import decontamination, external_shuffle, mixing, quality, similar_texts
from tagledger.llm.common import shared_folder, without

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or toxic."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into shards; adds ``shard`` and ``slot``, the place within it.

    Columns of these names that the documents bring along are replaced.
    """
    target = shared_folder(spark, "shards")
    schema = external_shuffle.write_shards(docs, target, SHARDS)
    own = [F.col(f"row.`{c}`") for c in without(docs, ["shard", "slot"])]
    return external_shuffle.read_shards(spark, target, schema).select(*own, "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = shared_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
