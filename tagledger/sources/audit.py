"""Check raw tables against their declared schemas before any job runs.

The audit compares, for every table, the union of declared and found columns (names compared
ignoring case) and reports both types. Found types come from the Parquet footers, so the audit
reads no data pages however large the tables are.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagledger.schemas import DECLARED
from tagledger.sources.tables import table_path

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("matches", T.BooleanType()),
    ]
)


class SchemaMismatch(RuntimeError):
    """A declared input column is missing or has another type."""


def found_schema(spark: SparkSession, source: str, name: str) -> T.StructType | None:
    try:
        return spark.read.parquet(table_path(source, name)).schema
    except Exception:
        return None


def audit_rows(spark: SparkSession, source: str, names: Iterable[str]) -> list[tuple]:
    rows = []
    for name in names:
        declared = {f.name.lower(): f for f in DECLARED[name].fields}
        found_fields = found_schema(spark, source, name)
        found = {f.name.lower(): f for f in (found_fields.fields if found_fields else [])}
        for key in list(declared) + [k for k in found if k not in declared]:
            d, f = declared.get(key), found.get(key)
            expected = d.dataType.simpleString() if d else None
            got = f.dataType.simpleString() if f else None
            column = d.name if d else f.name
            rows.append((name, column, expected, got, expected is not None and expected == got))
    return rows


def input_schema_audit(
    spark: SparkSession, source: str, names: Iterable[str] | None = None
) -> DataFrame:
    """One row per (table, column) of the declared and found schemas, with both types."""
    rows = audit_rows(spark, source, names or DECLARED.keys())
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def require_declared(spark: SparkSession, source: str, names: Iterable[str]) -> None:
    """Raise before any write when a declared column is missing or mistyped."""
    bad = [
        f"{t}.{c}: expected {e}, found {g}"
        for t, c, e, g, ok in audit_rows(spark, source, names)
        if e is not None and not ok
    ]
    if bad:
        raise SchemaMismatch("; ".join(bad))


def run_input_schema_audit(spark: SparkSession, source: str) -> DataFrame:
    return input_schema_audit(spark, source)
