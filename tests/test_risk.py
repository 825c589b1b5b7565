"""Replacement risk scores: held-out accuracy at a past cutoff whose outcomes are known."""

import bisect
import math
from datetime import date

from pyspark.sql import functions as F

from tagledger.plans import risk
from tagledger.sources.tables import Tables


def test_scores_beat_the_base_rate_on_held_out_contracts(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    cutoff = date(2023, 7, 1)
    data = risk.labelled(
        risk.contract_features(t.activations, t.tag_orders, t.toll_txns, cutoff),
        risk.replacement_outcomes(t.activations, cutoff),
    )
    fold = F.pmod(F.xxhash64("contract_id"), F.lit(4))
    train, test = data.where(fold != 0), data.where(fold == 0)
    base_logit, weights = risk.fit_weights(train)
    scored = (
        risk.score(test.drop("replaced"), base_logit, weights)
        .join(test.select("contract_id", "replaced"), "contract_id")
        .collect()
    )
    ys = [r.replaced for r in scored]
    ps = [r.score for r in scored]
    assert all(0 < p < 1 for p in ps)
    neg = sorted(p for p, y in zip(ps, ys) if not y)
    pos = [p for p, y in zip(ps, ys) if y]
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    rate = sum(ys) / len(ys)
    loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for p, y in zip(ps, ys)) / len(ys)
    base_loss = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert auc > 0.55
    assert loss < base_loss


def test_every_active_contract_is_scored_once(spark, data_root):
    source = f"{data_root}/sf0.01"
    scores = risk.run_replacement_risk_scores(spark, source)
    ids = [r.contract_id for r in scores.select("contract_id").collect()]
    assert len(ids) == len(set(ids))
    t = Tables(spark, source)
    active = t.activations.where(
        "root_id IS NOT NULL AND activated_ts < '2024-07-01' AND (cancelled_ts IS NULL OR cancelled_ts >= '2024-07-01')")
    assert set(ids) == {r.root_id for r in active.select("root_id").distinct().collect()}
