"""Session settings the library relies on, and the shared folder for lineage cuts.

Iterative jobs (chain resolution, numbering) cut their lineage with ``DataFrame.checkpoint``, which
writes to the cluster's shared checkpoint folder. That folder comes from the session
(``spark.checkpoint.dir``). Only a single-machine (``local``) session without that setting gets a
fresh temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs. Adaptive execution re-plans joins from
# real shuffle sizes, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, installed on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for checkpoints"
            )
        # A single-machine session has no shared storage to name; a fresh folder serves it.
        configured = tempfile.mkdtemp(prefix="tagledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def apply_recommended(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
