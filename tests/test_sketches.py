"""Approximate reports meet their stated error bounds against exact answers on the given tables."""

import duckdb

from tagledger.plans import usage


def test_distinct_subscriptions_estimate(spark, data_root):
    source = f"{data_root}/sf0.1"
    got = {(r.month, r.merchant_id): r.approx_subscriptions
           for r in usage.run_approx_distinct_subscriptions(spark, source).collect()}
    exact = dict(((m, k), n) for m, k, n in duckdb.sql(
        f"SELECT CAST(date_trunc('month', txn_ts) AS DATE), merchant_id, count(DISTINCT subscription_id) "
        f"FROM '{source}/toll_txns.parquet' GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[k] - n) <= 0.15 * n for k, n in exact.items())
    assert all(got[k] == n for k, n in exact.items() if n <= 100)


def test_ticket_percentiles_within_rank_error(spark, data_root):
    source = f"{data_root}/sf0.1"
    got = {r.kind: r for r in usage.run_approx_ticket_percentiles(spark, source).collect()}
    amounts = {}
    for kind, amount in duckdb.sql(
            f"SELECT kind, CAST(amount AS DOUBLE) FROM '{source}/toll_txns.parquet' WHERE amount IS NOT NULL").fetchall():
        amounts.setdefault(kind, []).append(amount)
    assert set(got) == set(amounts)
    for kind, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = getattr(got[kind], col)
            rank = next(i for i in range(n) if i + 1 >= q * n)
            lo, hi = max(0, int(rank - 0.01 * n)), min(n - 1, int(rank + 0.01 * n))
            exact = values[rank]
            assert values[lo] <= est <= values[hi] or abs(est - exact) <= 0.05 * abs(exact)
