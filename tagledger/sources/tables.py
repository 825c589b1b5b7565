"""Reading the raw tables.

Each table is one Parquet dataset ``<source>/<name>.parquet`` (a file or a folder of files). Tables
are read with their declared schema, so a missing or mistyped column fails at the boundary instead
of deep inside a report, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagledger.schemas import READABLE

def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(READABLE[name]).parquet(table_path(source, name))


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame | None:
    """The table at ``path``, or None while nothing exists there. Any other read error is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in READABLE:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]
