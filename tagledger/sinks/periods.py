"""Tables saved month by month: a run replaces its own periods, also when it has no rows for them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tagledger.session import checkpoint_dir

PERIOD = ["ref_year", "ref_month"]


def replace_periods(rows: DataFrame, path: str, periods: Iterable[tuple[int, int]] | None = None) -> None:
    """Save ``rows`` as the whole content of ``periods`` in the table at ``path``.

    The table is partitioned by ``ref_year`` and ``ref_month``; all other periods stay as they are. A
    period without rows ends up empty, so a rerun that yields nothing leaves no old rows behind.
    Without ``periods``, those found in ``rows`` are replaced. Rows of any other period are refused before
    anything is written. The files of a large month are written by several tasks.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    found = {tuple(r) for r in rows.select(*PERIOD).distinct().collect()}
    wanted = found if periods is None else set(periods)
    if found - wanted:
        raise ValueError(f"rows of other periods than {sorted(wanted)}: {sorted(found - wanted, key=str)}")
    if found:
        (
            rows.hint("rebalance", *PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PERIOD)
            .parquet(path)
        )
    for year, month in sorted(wanted - found):
        rows.drop(*PERIOD).write.mode("overwrite").parquet(f"{path.rstrip('/')}/ref_year={year}/ref_month={month}")
