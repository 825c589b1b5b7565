"""Parameters of the reports: run date, campaign patterns, ids, labels and fees.

Every report takes an explicit run date (``as_of``), the day the report is run for. ``D`` below is
``as_of - 1 day``, the last complete day. No report reads the clock; only the export log stamps
the time of an export when the caller gives none.

Patterns use SQL ``LIKE`` syntax. Whether a pattern is matched ignoring case is part of each
field's name (``*_ilike``) because the reports differ on purpose: some filter ignoring case and
then relabel respecting case.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Run date of the shipped configuration; callers pass their own for real runs.
DEFAULT_AS_OF = date(2024, 7, 1)


@dataclass(frozen=True)
class BillingConfig:
    """Replacement billing: which orders the sponsor pays for."""

    as_of: date = DEFAULT_AS_OF
    # Orders of the sponsored campaign, matched ignoring case.
    order_campaign_ilike: str = "%OfferLifetime%"
    # Campaign codes kept as they are (respecting case); any other code becomes the fallback.
    kept_campaign_like: tuple[str, ...] = ("%OfferLifetime%", "%financing%")
    campaign_fallback: str = "Tombado"
    # Replacement candidates: relabelled campaign, ignoring case.
    candidate_campaign_ilike: str = "%Offer%"
    # Channels of a partner reseller, excluded from candidates (ignoring case; NULL also drops).
    excluded_channel_ilike: str = "%RV%"
    # Helpdesk channel, matched respecting case; helpdesk replacements are never billed.
    helpdesk_channel_like: str = "%Helpdesk%"
    # Order origins (integration source ids) that the billing accepts.
    billing_origins: tuple[int, ...] = (5, 18)
    # Promotional-event campaigns that can give a contract its origin.
    promo_campaign_ilike: str = "%festival%"
    # A contract whose origin campaign matches this pattern is a campaign contract.
    origin_campaign_ilike: str = "%lifetime%"
    origin_campaign_label: str = "campaign"
    origin_fallback_label: str = "legacy"
    # Activation dates before this day are raised to it.
    activation_floor: date = date(2021, 10, 1)
    # Offer whose BIN list decides if the customer's card is eligible.
    offer_id: int = 315
    offer_kind: str = "Bin"
    fee: int = 8
    free_months: int = 12
    # A stored card counts only when it was on file by the order date.
    cards_by_order_date: bool = True
    # Prefer an activated tag when an order carries several (opt-in; off reproduces the report).
    prefer_activated: bool = False


@dataclass(frozen=True)
class OrderExtractConfig:
    """Numbered order, delivery and activation extract."""

    as_of: date = DEFAULT_AS_OF
    campaign_ilike: str = "%OfferLifetime%"
    statuses: tuple[int, ...] = (3, 6)
    origins: tuple[int, ...] = (17, 18, 32, 33, 34, 35)
    # Months before D's month that the window reaches back.
    months_back: int = 6
    # "replacement" copies the replacement flag; "price" derives free shipping from the price rule.
    free_shipping_from: str = "replacement"


@dataclass(frozen=True)
class SnapshotConfig:
    """Monthly billable tag snapshot."""

    as_of: date = DEFAULT_AS_OF
    campaign_ilike: str = "%Offer%"
    campaign_fallback: str = "Tombados"
    order_date_floor: date = date(2021, 10, 1)


@dataclass(frozen=True)
class CohortConfig:
    """Replacement cohorts by activation month."""

    as_of: date = DEFAULT_AS_OF
    start: date = date(2023, 3, 1)
    campaign_like: str = "%Offer%"
    campaign_label: str = "campaign"
    campaign_fallback: str = "Tombados"


@dataclass(frozen=True)
class ParkingConfig:
    """Parking revenue, coverage and activity reports of one merchant group."""

    start: date = date(2024, 1, 1)
    group_id: int = 30
    group_name: str = "CENTRO PARK GROUP"
    segment: str = "RETAIL"
    excluded_subsegment_ilike: str = "CAR%EASY"
    coverage_after: date = date(2024, 4, 1)
    by_ticket_price: bool = True


@dataclass(frozen=True)
class StreamConfig:
    """Streaming jobs over arriving transaction files."""

    # Transactions arriving later than this after their transaction time are dropped.
    lateness: str = "45 days"
    # Optional watermark on the parking feed's day; None keeps every distinct row exactly.
    feed_lateness: str | None = None
    max_files_per_trigger: int = 32
