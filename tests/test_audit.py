"""Schema audit: the given tables match; a mistyped or missing column is caught before writes."""

import pytest
from pyspark.sql import functions as F

from tagledger.schemas import DECLARED
from tagledger.sources.audit import SchemaMismatch, input_schema_audit, require_declared


def test_given_tables_match_their_declared_schemas(spark, data_root):
    rows = input_schema_audit(spark, f"{data_root}/sf0.01").collect()
    assert {r.table_name for r in rows} == set(DECLARED)
    assert len(rows) == sum(len(s.fields) for s in DECLARED.values())
    assert all(r.matches for r in rows)


def test_mistyped_and_missing_columns_are_reported(spark, data_root, scratch):
    merchants = spark.read.parquet(f"{data_root}/sf0.001/merchants.parquet")
    broken = merchants.withColumn("group_id", F.col("group_id").cast("string")).drop("category")
    broken = broken.withColumn("Extra", F.lit(1))
    broken.write.parquet(f"{scratch}/merchants.parquet")
    rows = {r.column_name: r for r in input_schema_audit(spark, scratch, ["merchants"]).collect()}
    assert rows["group_id"].expected_type == "int" and rows["group_id"].found_type == "string"
    assert not rows["group_id"].matches
    assert rows["category"].found_type is None and not rows["category"].matches
    assert rows["Extra"].expected_type is None and not rows["Extra"].matches
    with pytest.raises(SchemaMismatch):
        require_declared(spark, scratch, ["merchants"])
    require_declared(spark, f"{data_root}/sf0.001", ["merchants"])
