"""Which service contact came before a sale, and how long new customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def enrollment_attribution(enrollments: DataFrame, interactions: DataFrame, within_days: int = 90) -> DataFrame:
    """Each account with an enrollment date, and the customer's latest contact on that day or up
    to ``within_days`` before it; of several on one day the one with the highest id.

    Contacts and enrollments are first reduced to one row per customer and day, so the series
    that is followed in order is no longer than the calendar, however active the customer is.
    """
    accounts = enrollments.where(F.col("enrollment_date").isNotNull()).select(
        "product_id", "customer_id", "product_type", "enrollment_date")
    contacts = interactions.where(F.col("customer_id").isNotNull() & F.col("interaction_date").isNotNull()).groupBy(
        "customer_id", F.col("interaction_date").alias("day")).agg(
        F.max(F.struct("interaction_id", "interaction_type")).alias("contact"))
    asked = accounts.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("enrollment_date").alias("day")).distinct()
    days = contacts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.when(F.col("contact").isNotNull(), F.struct("day", "contact.interaction_id", "contact.interaction_type"))
    latest = days.withColumn("latest", F.last(dated, ignorenulls=True).over(so_far)).where("asked").select(
        "customer_id", F.col("day").alias("enrollment_date"), "latest.interaction_id", "latest.interaction_type",
        F.datediff("day", "latest.day").alias("days_after_contact")).where(F.col("days_after_contact") <= within_days)
    return accounts.join(latest, ["customer_id", "enrollment_date"], "left").select(
        "product_id", "customer_id", "product_type", "enrollment_date", "interaction_id", "interaction_type", "days_after_contact")


def signup_cohort_retention(customers: DataFrame, txns: DataFrame, interactions: DataFrame) -> DataFrame:
    """How many customers of each signup month were active in each month from then on:
    ``cohort_month, months_since_signup, cohort_customers, active_customers, retention_rate``."""
    cohorts = customers.where(F.col("signup_date").isNotNull()).select("customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    months = txns.select("customer_id", F.trunc("transaction_date", "month").alias("month")).unionByName(
        interactions.select("customer_id", F.trunc("interaction_date", "month").alias("month"))).distinct()
    active = cohorts.join(months, "customer_id").where(F.col("month") >= F.col("cohort_month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_signup"), "cohort_customers",
        "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))
