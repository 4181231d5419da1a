"""Groups of customers linked by a shared email address or mobile number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.components import connected_components


def contact_links(customers: DataFrame) -> DataFrame:
    """``customer_id, contact``: one row per non-NULL cleaned email or mobile."""
    email = customers.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("email:"), F.col("email")).alias("contact"))
    mobile = customers.where(F.col("mobile_e164").isNotNull()).select(
        "customer_id", F.concat(F.lit("mobile:"), F.col("mobile_e164")).alias("contact"))
    return email.unionByName(mobile).distinct()


def shared_contact_groups(customers: DataFrame) -> DataFrame:
    """Customers in a group of two or more: ``customer_id, group_id, group_size``.

    Contacts with one holder link nobody and are left out. All holders of another are
    linked to the one with the smallest id, so a contact that many share adds one link per
    holder; groups are what these links connect, directly or through a chain.
    """
    held = contact_links(customers)
    shared = held.groupBy("contact").agg(F.min("customer_id").alias("other"), F.count("*").alias("holders"))
    links = held.join(shared.where("holders > 1"), "contact").select(F.col("customer_id").alias("node"), "other")
    groups = connected_components(links).select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
