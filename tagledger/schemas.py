"""Declared schema of every raw input table.

Inputs are read with these schemas and checked at the boundary (see ``sources.audit``). Times are
timestamps without zone; money is ``decimal(12,2)`` unless a column is named ``*_cents``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACTIVATIONS = _schema(
    ("subscription_id", T.LongType()),
    ("parent_id", T.LongType()),
    ("root_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("is_individual", T.BooleanType()),
    ("document", T.StringType()),
    ("tag_id", T.LongType()),
    ("nfc", T.StringType()),
    ("activated_ts", TS),
    ("cancelled_ts", TS),
    ("plan_name", T.StringType()),
    ("fee", MONEY),
    ("segment", T.StringType()),
    ("subsegment", T.StringType()),
)

TAG_ORDERS = _schema(
    ("order_no", T.LongType()),
    ("sales_order_id", T.LongType()),
    ("ordered_ts", TS),
    ("status", T.IntegerType()),
    ("campaign", T.StringType()),
    ("channel", T.StringType()),
    ("document", T.StringType()),
    ("replaced_id", T.LongType()),
    ("amount_cents", T.LongType()),
    ("replacement_fee", MONEY),
    ("payment_method_id", T.IntegerType()),
    ("auto_activation", T.BooleanType()),
    ("customer_origin", T.StringType()),
    ("origin_id", T.IntegerType()),
    ("sales_document", T.StringType()),
    ("is_replacement", T.BooleanType()),
    ("tag_price", MONEY),
    ("order_total", MONEY),
)

SHIPMENT_TAGS = _schema(
    ("shipment_id", T.LongType()),
    ("order_no", T.LongType()),
    ("delivered_ts", TS),
    ("nfc", T.StringType()),
)

PROMO_TAGS = _schema(("nfc", T.StringType()), ("campaign", T.StringType()))

CARD_TOKENS = _schema(
    ("token_id", T.LongType()),
    ("document", T.StringType()),
    ("bin", T.StringType()),
    ("payment_method", T.StringType()),
    ("result", T.StringType()),
    ("created_ts", TS),
)

STORED_CARDS = _schema(
    ("card_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("bin", T.StringType()),
    ("created_ts", TS),
)

BIN_OFFERS = _schema(
    ("offer_id", T.IntegerType()),
    ("kind", T.StringType()),
    ("value", T.StringType()),
)

TAG_SNAPSHOTS = _schema(
    ("ref_date", T.DateType()),
    ("ref_year", T.IntegerType()),
    ("ref_month", T.IntegerType()),
    ("subscription_id", T.LongType()),
    ("root_id", T.LongType()),
    ("tag_id", T.LongType()),
    ("document", T.StringType()),
    ("campaign", T.StringType()),
    ("bin", T.StringType()),
    ("order_date", T.DateType()),
    ("offer_activation_date", T.DateType()),
    ("last_txn_date", T.DateType()),
    ("plan_name", T.StringType()),
    ("tag_status", T.StringType()),
    ("channel", T.StringType()),
    ("remuneration", MONEY),
    ("billable", T.IntegerType()),
)

REPLACEMENT_LOG = _schema(
    ("ref_year", T.IntegerType()),
    ("ref_month", T.IntegerType()),
    ("order_no", T.LongType()),
    ("order_date", T.DateType()),
    ("root_id", T.LongType()),
    ("reason", T.StringType()),
)

TOLL_TXNS = _schema(
    ("txn_id", T.LongType()),
    ("subscription_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("kind", T.StringType()),
    ("txn_ts", TS),
    ("reference_date", T.DateType()),
    ("entry_ts", TS),
    ("posted_ts", TS),
    ("amount", MONEY),
    ("discount", MONEY),
    ("gateway_ref", T.StringType()),
)

AUTHORIZATIONS = _schema(
    ("txn_id", T.LongType()),
    ("subscription_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("entry_ts", TS),
    ("amount", MONEY),
    ("status", T.StringType()),
)

MERCHANTS = _schema(
    ("merchant_id", T.LongType()),
    ("group_id", T.IntegerType()),
    ("group_name", T.StringType()),
    ("trade_name", T.StringType()),
    ("category", T.StringType()),
    ("is_affiliate", T.BooleanType()),
)

PARTNER_CONTRACTS = _schema(
    ("contract_id", T.LongType()),
    ("partner_id", T.LongType()),
    ("document", T.StringType()),
)

CONTRACT_ACTIVATIONS = _schema(
    ("contract_id", T.LongType()),
    ("subscription_id", T.LongType()),
)

DECLARED: dict[str, T.StructType] = {
    "activations": ACTIVATIONS,
    "tag_orders": TAG_ORDERS,
    "shipment_tags": SHIPMENT_TAGS,
    "promo_tags": PROMO_TAGS,
    "card_tokens": CARD_TOKENS,
    "stored_cards": STORED_CARDS,
    "bin_offers": BIN_OFFERS,
    "tag_snapshots": TAG_SNAPSHOTS,
    "replacement_log": REPLACEMENT_LOG,
    "toll_txns": TOLL_TXNS,
    "authorizations": AUTHORIZATIONS,
    "merchants": MERCHANTS,
}

# Partner companies send their own tables; the audit of the company's raw tables leaves them out.
READABLE = DECLARED | {
    "partner_contracts": PARTNER_CONTRACTS,
    "contract_activations": CONTRACT_ACTIVATIONS,
}
