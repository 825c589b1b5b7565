"""Which customer ids belong to the same person or company, so that reports count each once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.columns import strip_leading_zeros
from tagledger.operators.components import connected_components
from tagledger.sources.tables import Tables


def customer_documents_of_all(activations: DataFrame, contracts: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (customer_id, document): of a customer's tags, and of the partner contracts these are under."""
    document = F.nullif(strip_leading_zeros(F.translate("document", ".-", "")), F.lit("")).alias("document")
    under_contract = (
        links.join(contracts.select("contract_id", document), "contract_id")
        .join(activations.select("subscription_id", "customer_id"), "subscription_id")
    )
    known = activations.select("customer_id", document).union(under_contract.select("customer_id", "document"))
    return known.where("customer_id IS NOT NULL AND document IS NOT NULL").distinct()


def customer_identity_resolution(activations: DataFrame, contracts: DataFrame, links: DataFrame) -> DataFrame:
    """One row per customer: its party (the lowest customer id), and the party's customers and documents.

    Customers that share a document are one party, through any number of steps. A document links each of its
    customers with the lowest one only, so one that thousands share adds no more links than it has
    customers.
    """
    known = customer_documents_of_all(activations, contracts, links)
    lowest = known.groupBy("document").agg(F.min("customer_id").alias("lowest"))
    roots = connected_components(known.join(lowest, "document"), "customer_id", "lowest")
    customers = activations.select("customer_id").where("customer_id IS NOT NULL").distinct()
    party = customers.join(roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("party_id"))
    sizes = party.groupBy("party_id").agg(F.count(F.lit(1)).alias("customers"))
    documents = party.join(known, "customer_id").groupBy("party_id").agg(F.countDistinct("document").alias("documents"))
    return party.join(sizes, "party_id").join(documents, "party_id", "left").select(
        "customer_id", "party_id", "customers", F.coalesce("documents", F.lit(0)).alias("documents"))


def run_customer_identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return customer_identity_resolution(t.activations, t.partner_contracts, t.contract_activations)
