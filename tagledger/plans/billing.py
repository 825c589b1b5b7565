"""Replacement billing: which tag replacements the sponsor pays for this month.

The job runs for a run date ``as_of``; D is the day before. It covers replacement orders from the
first day of D's month up to ``as_of``:

1. Activation base: individual customers' activations before ``as_of``; later cancellations are
   blanked. The (customer, document) bridge and the approved card registrations derive from it.
2. Orders: completed campaign orders with their shipped tags, normalized document, value, free
   flag and accepted origin.
3. Origin: every subscription of a chain inherits the origin of its root, from the campaign order
   that shipped the root's tag, else from a promotional event.
4. Candidates: this month's replacement orders from accepted origins and channels, each with the
   first activation of its tag on or after the order date and the subscription it actually
   replaced (a forward as-of lookup). One tag is kept per order.
5. Card: the BIN of the latest approved gateway token on file at the order date, else of the
   latest stored card (a backward as-of lookup).
6. Verdict: the first failing rule among helpdesk channel, customer paid, no declared replaced
   subscription and card BIN outside the offer; else ``ok``.
7. The 12-month rule over the saved verdicts of earlier months plus this run's: an ``ok`` order
   whose contract had another ``ok`` order with a lower number dated at most 12 months earlier
   becomes ``repeat_free``. ``ok`` pays the fee, ``repeat_free`` pays 0.
8. Report: old and new tag looked up, period and run time stamped, repeated rows removed.

The as-of lookups and the look-back rule are prefix scans (``operators.temporal``), so no step
compares all pairs of rows of a key; top-1 choices are aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagledger.config import BillingConfig
from tagledger.functions.columns import (
    cents_to_money,
    clamp_floor,
    day_of,
    first_match,
    label_by_pattern,
    lit_date,
    lit_ts,
    matches,
    midnight,
    month_start,
    normalize_document,
    not_matches,
    null_when,
    strip_leading_zeros,
)
from tagledger.operators.components import connected_components
from tagledger.operators.dedup import top_value_per_key
from tagledger.operators.sets import replace_period
from tagledger.operators.temporal import asof_lookup, asof_lookups, prefix_extreme, range_bucket
from tagledger.session import checkpoint_dir
from tagledger.sinks.periods import replace_periods
from tagledger.sources.tables import Tables

ACTIVATION_COLUMNS = [
    "subscription_id",
    "parent_id",
    "root_id",
    "customer_id",
    "document",
    "tag_id",
    "nfc",
    "activated_ts",
    "cancelled_ts",
    "plan_name",
    "fee",
]

ORDER_COLUMNS = [
    "order_no",
    "order_date",
    "campaign",
    "document",
    "order_value",
    "replaced_id",
    "is_free",
    "nfc",
    "channel",
    "replacement_fee",
    "is_replacement",
    "origin_id",
]

REPORT_COLUMNS = [
    "ref_year",
    "ref_month",
    "bin",
    "old_tag_id",
    "order_date",
    "new_tag_id",
    "activation_date",
    "origin",
    "root_id",
    "order_no",
    "sponsor_amount",
    "is_free",
    "reason",
    "processed_at",
]

HISTORY_COLUMNS = ["ref_year", "ref_month", "order_no", "order_date", "root_id", "reason"]

REASON_OK = "ok"
REASON_REPEAT = "repeat_free"

# First day of the month an order belongs to. Stages that bill several months at once carry it as a
# key, and each row sees only what was known by the end of that month.
MONTH = "billed_month"

# Sequence numbers are sliced into ranges of this width for the two-level look-back scan.
ORDER_NO_BUCKET = 1 << 16


def last_day(as_of: date) -> date:
    return as_of - timedelta(days=1)


def month_start_of(d: date) -> date:
    return date(d.year, d.month, 1)


# 1. Activation base -------------------------------------------------------------------------


def individual_activations(activations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Activations of individual customers; with ``as_of``, those before it with cancellations on
    or after it blanked."""
    a = activations.where(F.col("is_individual"))
    if as_of is not None:
        a = a.where(F.col("activated_ts") < lit_ts(as_of)).withColumn(
            "cancelled_ts", null_when("cancelled_ts", F.col("cancelled_ts") >= lit_ts(as_of))
        )
    return a.select(*ACTIVATION_COLUMNS)


def customer_documents(acts: DataFrame) -> DataFrame:
    """Distinct (customer, document) pairs; one document may belong to several customers."""
    return acts.select("customer_id", "document").distinct()


def approved_tokens(tokens: DataFrame, as_of: date) -> DataFrame:
    """Gateway registrations answered exactly 'Approved' before ``as_of``, keyed by the
    zero-stripped document."""
    return tokens.where(
        (F.col("result") == "Approved") & (F.col("created_ts") < lit_ts(as_of))
    ).withColumn("doc_key", strip_leading_zeros("document"))


def approved_card_tokens(tokens: DataFrame, bridge: DataFrame, as_of: date) -> DataFrame:
    """Approved tokens linked to every customer holding the token's document."""
    t = approved_tokens(tokens, as_of)
    b = bridge.where(F.col("document").isNotNull()).withColumnRenamed("document", "doc_key")
    return t.join(b, "doc_key").select("customer_id", "token_id", "bin", "payment_method", "created_ts")


def stored_cards_before(cards: DataFrame, as_of: date) -> DataFrame:
    return cards.where(F.col("created_ts") < lit_ts(as_of))


# 2. Orders -----------------------------------------------------------------------------------


def enrich_orders(orders: DataFrame, shipments: DataFrame, as_of: date, cfg: BillingConfig) -> DataFrame:
    """Completed campaign orders before ``as_of``, one row per shipped tag (NULL tag if none)."""
    o = orders.where(
        (F.col("status") == 6)
        & matches("campaign", cfg.order_campaign_ilike, ignore_case=True)
        & (F.col("ordered_ts") < lit_ts(as_of))
    )
    s = shipments.select("order_no", "nfc")
    sales_flag = F.when(F.col("sales_order_id").isNotNull(), F.coalesce(
        F.col("is_replacement").cast("int"), F.lit(0)
    ))
    return o.join(s, "order_no", "left").select(
        "order_no",
        day_of("ordered_ts").alias("order_date"),
        label_by_pattern(
            "campaign", cfg.kept_campaign_like, cfg.campaign_fallback, ignore_case=False
        ).alias("campaign"),
        normalize_document("document", "sales_document").alias("document"),
        cents_to_money("amount_cents").alias("order_value"),
        "replaced_id",
        F.when(F.col("tag_price") > 0, 0).otherwise(1).alias("is_free"),
        "nfc",
        "channel",
        "replacement_fee",
        sales_flag.alias("is_replacement"),
        F.when(F.col("origin_id").isin(*cfg.billing_origins), F.col("origin_id"))
        .cast("int")
        .alias("origin_id"),
    )


# 3. Origin -----------------------------------------------------------------------------------


def root_origins(
    acts: DataFrame, orders: DataFrame, promos: DataFrame, cfg: BillingConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Per root activation: floored activation date and origin campaign (order, else promotion).

    ``by`` names columns of activations and orders that must agree as well."""
    roots = acts.where(F.col("parent_id").isNull()).withColumn("_nfc", F.upper("nfc"))
    # Only distinct (code, campaign) pairs matter for the labels, so both sides are reduced first:
    # a popular tag code then joins a handful of campaigns, not every order and promotion row.
    o = orders.select(*by, F.upper("nfc").alias("_nfc"), F.col("campaign").alias("_order_campaign"))
    o = o.where(F.col("_nfc").isNotNull()).distinct()
    p = (
        promos.where(matches("campaign", cfg.promo_campaign_ilike, ignore_case=True))
        .select(F.upper("nfc").alias("_nfc"), F.col("campaign").alias("_promo_campaign"))
        .distinct()
    )
    return (
        roots.join(o, [*by, "_nfc"], "left")
        .join(p, "_nfc", "left")
        .select(
            *by,
            "root_id",
            clamp_floor(day_of("activated_ts"), lit_date(cfg.activation_floor)).alias(
                "activation_date"
            ),
            F.coalesce("_order_campaign", "_promo_campaign").alias("campaign"),
        )
    )


def tag_campaigns(orders: DataFrame) -> DataFrame:
    """Distinct (nfc, campaign) of enriched orders, by the month of the order."""
    return orders.where(F.col("nfc").isNotNull()).select(
        F.upper("nfc").alias("nfc"), "campaign",
        F.year("order_date").alias("ref_year"), F.month("order_date").alias("ref_month")).distinct()


def save_tag_campaigns(t: Tables, path: str, cfg: BillingConfig = BillingConfig(), *, all_months: bool = False) -> None:
    """Keep the table from tag code to order campaign at ``path`` up to date with the run date.

    Only orders of D's month are read and only that month is replaced. ``all_months`` builds the table anew
    from all orders before the run date.
    """
    orders, periods = t.tag_orders, None
    if not all_months:
        d = last_day(cfg.as_of)
        orders, periods = orders.where(F.col("ordered_ts") >= lit_ts(month_start_of(d))), [(d.year, d.month)]
    replace_periods(tag_campaigns(enrich_orders(orders, t.shipment_tags, cfg.as_of, cfg)), path, periods)


def attribute_origin(
    acts: DataFrame,
    orders: DataFrame,
    promos: DataFrame,
    cfg: BillingConfig,
    only: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every subscription with its root's origin and floored activation date; a root matching several campaigns can
    carry both labels.

    ``only`` (a one-column frame of subscription ids) restricts the work to those subscriptions
    and the roots of their chains; their labels are the same as in the full table. ``by`` is that of
    ``root_origins``.
    """
    labelled, root_rows = acts, acts
    if only is not None:
        wanted = only.toDF("subscription_id").where(F.col("subscription_id").isNotNull())
        labelled = acts.join(wanted.distinct(), "subscription_id", "left_semi")
        roots = labelled.select("root_id").where(F.col("root_id").isNotNull()).distinct()
        root_rows = acts.join(roots, "root_id", "left_semi")
        # The roots' codes are few, so the orders and promotions of all others go before any shuffle.
        codes = root_rows.where(F.col("parent_id").isNull()).select(F.upper("nfc").alias("_code")).where("_code IS NOT NULL").distinct()
        orders = orders.join(codes, F.upper("nfc") == F.col("_code"), "left_semi")
        promos = promos.join(codes, F.upper("nfc") == F.col("_code"), "left_semi")
    origins = root_origins(root_rows, orders, promos, cfg, by).where(F.col("root_id").isNotNull())
    label = F.when(
        matches("campaign", cfg.origin_campaign_ilike, ignore_case=True), cfg.origin_campaign_label
    ).otherwise(cfg.origin_fallback_label)
    o = origins.select(*by, "root_id", label.alias("origin"), "activation_date")
    return (
        labelled.join(o, [*by, "root_id"], "left")
        .select(
            *by,
            "subscription_id",
            "root_id",
            "customer_id",
            "document",
            F.coalesce("origin", F.lit(cfg.origin_fallback_label)).alias("origin"),
            "activation_date",
        )
        .distinct()
    )


# 4. Candidates -------------------------------------------------------------------------------


def activation_after(
    probes: DataFrame, acts: DataFrame, nfc: str, day: str, *, month: str | None = None, prune_events: bool = True
) -> DataFrame:
    """For each probe, the lowest-id activation of its tag code (ignoring case) at or after 00:00
    of ``day``: adds ``new_real`` (that subscription) and ``replaced_real`` (its parent).

    ``prune_events`` first narrows the activations to the probes' tag codes, which pays off when
    the probes are few (one month's orders) and not when they cover the whole table. ``month`` names a
    column with the month of ``day``; activations of later months then do not count."""
    keyed = probes.withColumn("_nfc_key", F.upper(nfc)).withColumn("_at", midnight(day))
    events = acts.select(
        *([month_start("activated_ts").alias(month)] if month else []),
        F.upper("nfc").alias("_nfc_key"), "activated_ts", "subscription_id", "parent_id"
    )
    found = asof_lookup(
        keyed,
        events,
        ["_nfc_key", *([month] if month else [])],
        "_at",
        "activated_ts",
        F.struct("subscription_id", "parent_id"),
        extreme="min",
        descending=True,
        out="_act",
        prune_events=prune_events,
    )
    return found.select(
        *probes.columns,
        F.col("_act.parent_id").alias("replaced_real"),
        F.col("_act.subscription_id").alias("new_real"),
    )


def candidate_orders(orders: DataFrame, as_of: date, cfg: BillingConfig, start: date | None = None) -> DataFrame:
    """This month's replacement orders, or those since ``start``, from accepted origins and channels."""
    start = start or month_start_of(last_day(as_of))
    return orders.where(
        matches("campaign", cfg.candidate_campaign_ilike, ignore_case=True)
        & not_matches("channel", cfg.excluded_channel_ilike, ignore_case=True)
        & (F.col("is_replacement") == 1)
        & F.col("origin_id").isin(*cfg.billing_origins)
        & (F.col("order_date") < lit_date(as_of))
        & (F.col("order_date") >= lit_date(start))
    )


def replacement_candidates(
    orders: DataFrame, acts: DataFrame, as_of: date, cfg: BillingConfig
) -> DataFrame:
    """This month's replacement orders with the activation each created."""
    return activation_after(candidate_orders(orders, as_of, cfg), acts, "nfc", "order_date").distinct()


def one_tag_per_order(candidates: DataFrame, prefer_activated: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Keep, per order (and ``by``), only the rows of one tag code.

    The report's rule takes the code whose actually-replaced id is highest, where a missing id
    ranks first, so an unactivated tag wins. ``prefer_activated`` ranks activated tags first.
    NULL codes compare through the sentinel '0', as the report does.
    """
    code = F.coalesce(F.upper("nfc"), F.lit("0"))
    keys = [*by, "order_no"]
    if prefer_activated:
        order = F.struct(F.col("new_real").isNotNull(), F.coalesce("replaced_real", F.lit(-1)))
        top = top_value_per_key(candidates, keys, order, "nfc", nulls_first=False)
    else:
        top = top_value_per_key(
            candidates, keys, F.col("replaced_real"), "nfc", nulls_first=True
        )
    top = top.select(*keys, F.coalesce(F.upper("top_value"), F.lit("0")).alias("_code"))
    return (
        candidates.withColumn("_code", code)
        .join(top, [*keys, "_code"])
        .drop("_code")
        .distinct()
    )


# 5. Card -------------------------------------------------------------------------------------


def card_at_order(
    orders: DataFrame,
    bridge: DataFrame,
    tokens: DataFrame,
    cards: DataFrame,
    as_of: date,
    *,
    cards_by_order_date: bool = True,
    prune_events: bool = True,
    month: str | None = None,
) -> DataFrame:
    """Per order: BIN of the highest approved token on file at the order date, source 'token';
    else of the highest stored card of the order's customers, source 'card'.

    ``orders`` holds order_no, document (zero-stripped) and order_date; orders whose document has
    no customer drop. A token whose BIN is NULL still wins over a stored card.

    ``month`` names a column of ``orders`` with the month of the order date, for orders of several months.
    ``bridge`` then has it too, as the month since which a customer has a document, and an order sees what
    was known by the end of its own month: what became known during a month counts from its first day.
    """
    by = [month] if month else []
    o = (
        orders.select(*by, "order_no", "document", "order_date")
        .where(F.col("document").isNotNull())
        .distinct()
    )
    b = bridge.where(F.col("document").isNotNull())
    if prune_events:
        b = b.join(o.select("document").distinct(), "document", "left_semi")
    if month:
        held = b.groupBy("document").agg(F.min(month).alias("_since"))
        o = o.join(held, "document").where(F.col("_since") <= F.col(month)).drop("_since")
    else:
        o = o.join(b.select("document").distinct(), "document", "left_semi")
    o = o.withColumn("_at", midnight("order_date"))
    t = approved_tokens(tokens, as_of).select(
        F.col("doc_key").alias("document"), "created_ts", "token_id", "bin"
    )
    # Stored cards are keyed by the documents of their customers (one per customer, or a few), so
    # the lookup never pairs an order with every customer of a popular document.
    on_file = F.col("created_ts")
    if month:
        on_file = F.greatest(on_file if cards_by_order_date else midnight(month_start(on_file)), midnight(month))
    card_events = stored_cards_before(cards, as_of).join(b, "customer_id").select(
        "document", on_file.alias("created_ts"), "card_id", "bin"
    )
    histories = {"_tok": (t, "created_ts", F.struct("token_id", "bin"))}
    if cards_by_order_date or month:
        histories["_card"] = (card_events, "created_ts", F.struct("card_id", "bin"))
    hits = asof_lookups(
        o, histories, ["document"], "_at", extreme="max", descending=False, prune_events=prune_events
    )
    if "_card" not in histories:
        best = card_events.groupBy("document").agg(F.max(F.struct("card_id", "bin")).alias("_card"))
        hits = hits.join(best, "document", "left")
    # An order may come with several documents. The token wins whenever there is one, even with a NULL BIN.
    both = hits.groupBy(*by, "order_no").agg(F.max("_tok").alias("_tok"), F.max("_card").alias("_card")).where(
        "_tok IS NOT NULL OR _card IS NOT NULL"
    )
    has_token = F.col("_tok").isNotNull()
    return both.select(
        *by,
        "order_no",
        F.when(has_token, F.col("_tok.bin")).otherwise(F.col("_card.bin")).alias("bin"),
        F.when(has_token, F.lit("token")).otherwise(F.lit("card")).alias("source"),
    )


# 6. Verdict ----------------------------------------------------------------------------------


def offer_bins(offers: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Distinct BINs listed for the sponsor's offer (kind compared exactly)."""
    return (
        offers.where((F.col("offer_id") == cfg.offer_id) & (F.col("kind") == cfg.offer_kind))
        .select(F.col("value").alias("bin"))
        .where(F.col("bin").isNotNull())
        .distinct()
    )


def classify_eligibility(
    picked: DataFrame,
    origins: DataFrame,
    acts: DataFrame,
    cards: DataFrame,
    bins: DataFrame,
    cfg: BillingConfig,
    by: Sequence[str] = (),
) -> DataFrame:
    """Adds origin and root (through the declared replaced id), activation date, BIN, offer
    status, the 0/1 billable flag and the first failing reason. All tables but ``bins`` agree in ``by``."""
    oa = origins.select(*by, F.col("subscription_id").alias("replaced_id"), "origin", "root_id").distinct()
    wanted = picked.select(*by, F.col("new_real").alias("subscription_id")).where(
        F.col("subscription_id").isNotNull()
    )
    new_act = (
        acts.join(wanted.distinct(), [*by, "subscription_id"], "left_semi")
        .select(
            *by,
            F.col("subscription_id").alias("new_real"),
            day_of("activated_ts").alias("activation_date"),
        )
        .distinct()
    )
    on_offer = bins.withColumn("bin_on_offer", F.lit(True))
    helpdesk = matches("channel", cfg.helpdesk_channel_like, ignore_case=False)
    no_replaced = F.col("replaced_id").isNull()
    invalid = F.col("bin_on_offer").isNull()
    paid = F.col("is_free") == 0
    joined = (
        picked.join(oa, [*by, "replaced_id"], "left")
        .join(new_act, [*by, "new_real"], "left")
        .join(cards.select(*by, "order_no", "bin"), [*by, "order_no"], "left")
        .join(on_offer, "bin", "left")
    )
    return joined.select(
        *picked.columns,
        "activation_date",
        "origin",
        "root_id",
        "bin",
        F.coalesce("bin_on_offer", F.lit(False)).alias("bin_on_offer"),
        F.when(no_replaced | invalid | helpdesk | paid, 0).otherwise(1).alias("billable"),
        first_match(
            [
                (helpdesk, "helpdesk"),
                (paid, "customer_paid"),
                (no_replaced, "no_replaced_id"),
                (invalid, "invalid_card"),
            ],
            REASON_OK,
        ).alias("reason"),
    ).distinct()


# 7. Timeline and the 12-month rule -----------------------------------------------------------


def period_match(as_of: date):
    d = last_day(as_of)
    return (F.col("ref_year") == d.year) & (F.col("ref_month") == d.month)


def billing_timeline(current: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Saved verdicts without D's month, plus this run's (order, date, reason, root)."""
    cols = ["order_no", "order_date", "reason", "root_id"]
    past = history.where(~period_match(as_of).eqNullSafe(True)).select(*cols)
    return current.select(*cols).unionByName(past)


def own_history(timeline: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of ``timeline`` that can bear on the orders of this run: theirs, and those of the same contracts.

    Orders and contracts of one month are few, so the saved verdicts are filtered where they are read.
    """
    orders = current.select("order_no").distinct()
    own = timeline.join(orders, "order_no", "left_semi")
    roots = own.select("root_id").where("root_id IS NOT NULL").distinct()
    return timeline.join(roots, "root_id", "left_semi").unionByName(own.where("root_id IS NULL"), allowMissingColumns=False)


def limit_free_replacements(timeline: DataFrame, months: int = 12, fee: int = 8) -> DataFrame:
    """Demote ``ok`` rows of a contract that already had an ``ok`` order with a lower number dated
    at most ``months`` earlier (no upper bound); then price: fee for ok, 0 for rows demoted here.

    Only the input reasons block, so an order demoted here still blocks later ones, while a stored
    ``repeat_free`` does not, and has no price of its own. NULL roots and order numbers never block and are never blocked.
    """
    ok = F.col("reason") == REASON_OK
    scanned = prefix_extreme(
        timeline,
        ["root_id"],
        "order_no",
        F.col("order_date"),
        ok,
        bucket=range_bucket(ORDER_NO_BUCKET),
        extreme="max",
        strict=True,
        out="_latest_earlier_ok",
    )
    blocked = ok & (F.col("_latest_earlier_ok") >= F.add_months("order_date", -months))
    reason = F.when(blocked, F.lit(REASON_REPEAT)).otherwise(F.col("reason"))
    amount = first_match([(blocked, 0), (ok, fee)], None)
    return (
        scanned.withColumn("sponsor_amount", amount.cast("int"))
        .withColumn("reason", reason)
        .drop("_latest_earlier_ok")
    )


def sponsor_invoice_summary(priced: DataFrame) -> DataFrame:
    """Per billing month and verdict: rows, distinct orders and the sponsor's total (0 for repeats, stored ones too)."""
    due = F.when(F.col("reason") == REASON_REPEAT, 0).otherwise(F.col("sponsor_amount"))
    return priced.groupBy("ref_year", "ref_month", "reason").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("order_no").alias("orders"),
        F.sum(due).cast("bigint").alias("sponsor_total"),
    )


# 8. Pricing and report -----------------------------------------------------------------------


def price_replacements(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Joins the verdicts back by order number alone (an order with two verdicts appears twice)."""
    v = verdicts.select(
        "order_no", "sponsor_amount", F.col("reason").alias("final_reason")
    )
    return classified.join(v, "order_no")


def named_activations(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ids of the subscriptions that ``orders`` declare replaced or have activated."""
    return orders.select(*by, F.explode(F.array("replaced_id", "new_real")).alias("subscription_id")).where(
        F.col("subscription_id").isNotNull()).distinct()


def replacement_report(
    priced: DataFrame, acts: DataFrame, as_of: date, run_ts: datetime | None = None, month: str | None = None
) -> DataFrame:
    """Final rows: old tag (declared replaced id), new tag and its activation, period, run time.

    With ``month``, a column of both tables, each row belongs to the run that bills its own month."""
    by = [month] if month else []
    period = F.col(month) if month else lit_date(last_day(as_of))
    # Wall-clock text cast to a timestamp without zone, so no time zone can shift the stamp.
    stamp = F.lit(run_ts.isoformat(sep=" ")).cast(T.TimestampNTZType()) if run_ts else (
        midnight(F.add_months(period, 1)) if month else lit_ts(as_of))
    # Only the activations the month's rows point at are looked up; the id set is small, so the
    # semi-joins broadcast it instead of shuffling the activation table.
    acts = acts.join(named_activations(priced, by), [*by, "subscription_id"], "left_semi")
    old = acts.select(*by, F.col("subscription_id").alias("replaced_id"), F.col("tag_id").alias("old_tag_id"))
    new = acts.select(
        *by,
        F.col("subscription_id").alias("new_real"),
        F.col("tag_id").alias("new_tag_id"),
        day_of("activated_ts").alias("_new_activation"),
    )
    return (
        priced.drop("activation_date")
        .join(old, [*by, "replaced_id"], "left")
        .join(new, [*by, "new_real"], "left")
        .select(
            F.year(period).alias("ref_year"),
            F.month(period).alias("ref_month"),
            "bin",
            "old_tag_id",
            "order_date",
            "new_tag_id",
            F.col("_new_activation").alias("activation_date"),
            "origin",
            "root_id",
            "order_no",
            "sponsor_amount",
            "is_free",
            F.col("final_reason").alias("reason"),
            stamp.alias("processed_at"),
        )
        .distinct()
    )


# Pipeline ------------------------------------------------------------------------------------


def _stage(method):
    """Build a stage's plan once per run, so every consumer shares one plan (and its exchanges)."""

    @wraps(method)
    def cached(self):
        key = method.__name__
        if key not in self._plans:
            self._plans[key] = method(self)
        return self._plans[key]

    return cached


class BillingRun:
    """The stages of one billing run, each available on its own for inspection and tests."""

    def __init__(
        self,
        t: Tables,
        cfg: BillingConfig = BillingConfig(),
        *,
        history: DataFrame | None = None,
        run_ts: datetime | None = None,
        campaigns: DataFrame | None = None,
    ):
        """``campaigns`` is the table that ``save_tag_campaigns`` maintains; without it, each run derives the
        tags' campaigns from all past orders."""
        self.t = t
        self.campaigns = campaigns
        self.cfg = cfg
        self.as_of = cfg.as_of
        self.history = history if history is not None else t.replacement_log
        self.run_ts = run_ts
        self._plans: dict[str, DataFrame] = {}

    @_stage
    def activations(self) -> DataFrame:
        return individual_activations(self.t.activations, self.as_of)

    @_stage
    def bridge(self) -> DataFrame:
        return customer_documents(self.activations())

    @_stage
    def orders(self) -> DataFrame:
        return enrich_orders(self.t.tag_orders, self.t.shipment_tags, self.as_of, self.cfg)

    @_stage
    def month_orders(self) -> DataFrame:
        """Enriched orders of D's month; no older order is joined with its tags."""
        start = month_start_of(last_day(self.as_of))
        return enrich_orders(
            self.t.tag_orders.where(F.col("ordered_ts") >= lit_ts(start)), self.t.shipment_tags, self.as_of, self.cfg)

    @_stage
    def origins(self) -> DataFrame:
        return attribute_origin(self.activations(), self.orders(), self.t.promo_tags, self.cfg)

    @_stage
    def candidates(self) -> DataFrame:
        # The month's orders are few and feed both the key pruning and the lookup: compute once.
        checkpoint_dir(self.t.spark)
        month = candidate_orders(self.month_orders(), self.as_of, self.cfg).checkpoint(eager=True)
        return activation_after(month, self.activations(), "nfc", "order_date").distinct()

    @_stage
    def picked(self) -> DataFrame:
        """This month's candidates with one tag per order, materialized once.

        The set is small (one month of replacement orders) and every later stage reads it several
        times; a checkpoint in the shared folder computes it once and cuts the lineage there.
        """
        checkpoint_dir(self.t.spark)
        return one_tag_per_order(self.candidates(), self.cfg.prefer_activated).checkpoint(eager=True)

    @_stage
    def cards(self) -> DataFrame:
        return card_at_order(
            self.picked(),
            self.bridge(),
            self.t.card_tokens,
            self.t.stored_cards,
            self.as_of,
            cards_by_order_date=self.cfg.cards_by_order_date,
        )

    @_stage
    def classified(self) -> DataFrame:
        needed = attribute_origin(
            self.activations(),
            self.orders() if self.campaigns is None else self.campaigns,
            self.t.promo_tags,
            self.cfg,
            only=self.picked().select("replaced_id"),
        ).drop("activation_date").distinct()
        classified = classify_eligibility(
            self.picked(),
            needed,
            self.activations(),
            self.cards(),
            offer_bins(self.t.bin_offers, self.cfg),
            self.cfg,
        )
        # Read by both the timeline and the pricing join; as small as the month's orders.
        return classified.checkpoint(eager=True)

    @_stage
    def timeline(self) -> DataFrame:
        return billing_timeline(self.classified(), self.history, self.as_of)

    @_stage
    def verdicts(self) -> DataFrame:
        needed = own_history(self.timeline(), self.classified())
        return limit_free_replacements(needed, self.cfg.free_months, self.cfg.fee)

    @_stage
    def report(self) -> DataFrame:
        priced = price_replacements(self.classified(), self.verdicts())
        return replacement_report(priced, self.activations(), self.as_of, self.run_ts).select(
            *REPORT_COLUMNS
        )

    @_stage
    def refreshed_history(self) -> DataFrame:
        """Saved verdicts with D's month replaced by this run's verdicts."""
        fresh = self.report().select(*HISTORY_COLUMNS).distinct()
        return replace_period(self.history.select(*HISTORY_COLUMNS), fresh, period_match(self.as_of))


def save_period_verdicts(run: BillingRun, path: str) -> None:
    """Store this run's verdicts as D's month of a history table partitioned by year and month.

    Exactly that month is replaced, also by a run without rows, so a rerun of the same run date leaves
    the same history and every other period untouched.
    """
    d = last_day(run.as_of)
    replace_periods(run.report().select(*HISTORY_COLUMNS).distinct(), path, [(d.year, d.month)])


def run_months(first: date, last: date) -> list[date]:
    """Run dates that bill each month from ``first``'s month through ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(date(ny, nm, 1))
        y, m = ny, nm
    return out


def classified_months(t: Tables, first: date, as_of: date, cfg: BillingConfig) -> tuple[DataFrame, DataFrame]:
    """The classified replacement orders of all months from ``first`` up to ``as_of``, and the activations they name.

    Each row has its ``MONTH``, and is what a run for that month alone gives: every lookup leaves out what
    happened after that month. All months share one pass over the tables.
    """
    by, month = [MONTH], F.col(MONTH)
    acts = individual_activations(t.activations, as_of).withColumn("_since", month_start("activated_ts"))
    orders = enrich_orders(t.tag_orders, t.shipment_tags, as_of, cfg)
    wanted = candidate_orders(orders, as_of, cfg, first).withColumn(MONTH, month_start("order_date")).checkpoint(eager=True)
    found = activation_after(wanted, acts, "nfc", "order_date", month=MONTH).distinct()
    picked = one_tag_per_order(found, cfg.prefer_activated, by).checkpoint(eager=True)

    named = acts.join(named_activations(picked, by), "subscription_id").where(F.col("_since") <= month).checkpoint(eager=True)
    roots = named.select(MONTH, "root_id").where("root_id IS NOT NULL").distinct()
    roots = acts.where("parent_id IS NULL").join(roots, "root_id").where(F.col("_since") <= month).checkpoint(eager=True)
    codes = roots.select(MONTH, F.upper("nfc").alias("nfc")).where("nfc IS NOT NULL").distinct()
    campaigns = orders.groupBy(F.upper("nfc").alias("nfc"), "campaign").agg(F.min(month_start("order_date")).alias("_since"))
    campaigns = codes.join(campaigns, "nfc").where(F.col("_since") <= month)
    # A root may be named itself; repeated rows change no label.
    origins = attribute_origin(named.unionByName(roots), campaigns, t.promo_tags, cfg, by=by).drop("activation_date").distinct()

    bridge = acts.groupBy("customer_id", "document").agg(F.min("_since").alias(MONTH))
    cards = card_at_order(picked, bridge, t.card_tokens, t.stored_cards, as_of, cards_by_order_date=cfg.cards_by_order_date, month=MONTH)
    classified = classify_eligibility(picked, origins, named, cards, offer_bins(t.bin_offers, cfg), cfg, by)
    return classified.checkpoint(eager=True), named


def billing_rounds(classified: DataFrame, saved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which months can be settled together: (order_no, contracts) and (contracts, MONTH, round).

    Verdicts only meet within a contract, or where one order number stands in several contracts. ``contracts``
    names such a set, by its smallest root, or by the order if that has no root. Its months are numbered
    from 1 in their order; months with the same number in different sets have no bearing on each other.
    """
    pairs = classified.select("order_no", "root_id").union(saved.select("order_no", "root_id")).distinct().checkpoint(eager=True)
    orders = pairs.groupBy("order_no").agg(F.min("root_id").alias("node"))
    across = pairs.join(orders, "order_no").where("root_id != node").select(F.col("node").alias("left"), F.col("root_id").alias("right"))
    joined = connected_components(across, "left", "right").withColumnRenamed("root", "component")
    orders = orders.join(joined, "node", "left").select("order_no", F.struct(
        F.coalesce("component", "node").alias("root"), F.when(F.col("node").isNull(), F.col("order_no")).alias("order")).alias("contracts"))
    orders = orders.checkpoint(eager=True)
    months = classified.select("order_no", MONTH).join(orders, "order_no").select("contracts", MONTH).distinct()
    number = F.row_number().over(Window.partitionBy("contracts").orderBy(MONTH))
    return orders, months.withColumn("round", number).checkpoint(eager=True)


def replacement_billing_backfill(
    t: Tables, first_month: date, last_month: date, cfg: BillingConfig = BillingConfig()
) -> DataFrame:
    """Bill each month in order; each run reads the history the previous run saved.

    Only the 12-month rule depends on earlier runs, and only on those of the same contract. So the orders of all
    months are classified together, and their verdicts are settled in rounds: first every contract's first
    month with replacements, then its second, and so on. Each round is checkpointed (in the session's shared
    checkpoint folder).
    """
    checkpoint_dir(t.spark)
    first, as_of = month_start_of(first_month), run_months(first_month, last_month)[-1]
    classified, named = classified_months(t, first, as_of, cfg)
    saved = t.replacement_log.select(*HISTORY_COLUMNS)
    orders, months = billing_rounds(classified, saved)
    classified = classified.join(orders, "order_no").join(months, ["contracts", MONTH]).checkpoint(eager=True)
    # Of the saved verdicts, a run no longer sees those of its own month and of the months billed anew before it.
    history = saved.join(orders, "order_no").join(months.select("contracts").distinct(), "contracts", "left_semi").checkpoint(eager=True)
    number = lambda year, month: year * 12 + month
    period = number(F.col("ref_year"), F.col("ref_month"))
    renewed = F.col("ref_month").between(1, 12) & (period >= number(first.year, first.month)) & (
        period <= number(F.year(MONTH), F.month(MONTH)))
    columns = ["order_no", "order_date", "reason", "root_id"]
    settled = []
    for i in range(1, (months.agg(F.max("round")).first()[0] or 0) + 1):
        current = classified.where(F.col("round") == i)
        past = history.join(months.where(F.col("round") == i), "contracts").where(~F.coalesce(renewed, F.lit(False)))
        timeline = reduce(DataFrame.union, [
            current.select(*columns), past.select(*columns),
            *[s.select("order_no", "order_date", "final_reason", "root_id") for s in settled]])
        verdicts = limit_free_replacements(own_history(timeline, current), cfg.free_months, cfg.fee)
        settled.append(price_replacements(current, verdicts).distinct().checkpoint(eager=True))
    nothing = classified.limit(0).select("*", F.lit(0).alias("sponsor_amount"), F.lit("").alias("final_reason"))
    return replacement_report(reduce(DataFrame.unionByName, settled, nothing), named, as_of, month=MONTH).select(*REPORT_COLUMNS)


# Entry points --------------------------------------------------------------------------------


def _run(spark: SparkSession, source: str, cfg: BillingConfig) -> BillingRun:
    return BillingRun(Tables(spark, source), cfg)


def run_individual_activations(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).activations()


def run_customer_documents(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).bridge()


def run_approved_card_tokens(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    r = _run(spark, source, cfg)
    return approved_card_tokens(r.t.card_tokens, r.bridge(), cfg.as_of)


def run_enrich_orders(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).orders().select(*ORDER_COLUMNS)


def run_attribute_origin(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).origins()


def run_replacement_candidates(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).candidates()


def run_one_tag_per_order(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).picked()


def run_one_tag_per_order_prefer_activated(
    spark, source, cfg: BillingConfig = BillingConfig(prefer_activated=True)
) -> DataFrame:
    return _run(spark, source, cfg).picked()


def activation_for_order(orders: DataFrame, shipments: DataFrame, activations: DataFrame) -> DataFrame:
    """Per order and shipped tag code: the first activation of the tag on or after the order date
    (lowest subscription id) and the subscription it replaced."""
    pairs = (
        orders.join(shipments.select("order_no", "nfc"), "order_no")
        .where(F.col("nfc").isNotNull())
        .select("order_no", day_of("ordered_ts").alias("order_date"), "nfc")
        .distinct()
    )
    found = activation_after(pairs, activations, "nfc", "order_date", prune_events=False)
    return found.select(
        "order_no",
        "nfc",
        F.col("new_real").alias("subscription_id"),
        F.col("replaced_real").alias("parent_id"),
    )


def run_activation_for_order(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    t = Tables(spark, source)
    return activation_for_order(t.tag_orders, t.shipment_tags, t.activations)


def run_card_bin_at_order(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    """Card BIN of every completed order before the run date (not only this month's)."""
    r = _run(spark, source, cfg)
    o = r.t.tag_orders.where(
        (F.col("status") == 6)
        & (F.col("ordered_ts") < lit_ts(cfg.as_of))
        & F.col("document").isNotNull()
    ).select(
        "order_no",
        strip_leading_zeros("document").alias("document"),
        day_of("ordered_ts").alias("order_date"),
    )
    return card_at_order(
        o, r.bridge(), r.t.card_tokens, r.t.stored_cards, cfg.as_of,
        cards_by_order_date=cfg.cards_by_order_date, prune_events=False,
    )


def run_classify_eligibility(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).classified()


def run_billing_timeline(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).timeline()


def run_limit_free_replacements(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    """The 12-month rule and prices over the saved verdicts as they are."""
    log = Tables(spark, source).replacement_log
    return limit_free_replacements(log, cfg.free_months, cfg.fee).select(
        "ref_year", "ref_month", "order_no", "order_date", "root_id", "reason", "sponsor_amount"
    )


def run_sponsor_invoice_summary(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    log = Tables(spark, source).replacement_log
    return sponsor_invoice_summary(limit_free_replacements(log, cfg.free_months, cfg.fee))


def run_replacement_billing(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).report()


def run_replacement_history_refresh(spark, source, cfg: BillingConfig = BillingConfig()) -> DataFrame:
    return _run(spark, source, cfg).refreshed_history()


def run_replacement_billing_backfill(
    spark,
    source,
    cfg: BillingConfig = BillingConfig(),
    first_month: date | None = None,
) -> DataFrame:
    """Bill every month from ``first_month``, by default that of the oldest order, up to the run date."""
    t = Tables(spark, source)
    if first_month is None:
        oldest = t.tag_orders.agg(F.min("ordered_ts")).first()[0]
        first_month = min(oldest.date(), last_day(cfg.as_of)) if oldest else last_day(cfg.as_of)
    return replacement_billing_backfill(t, first_month, last_day(cfg.as_of), cfg)
