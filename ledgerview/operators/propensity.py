"""Learned scores over profile features: churn and card propensity, RFM clusters.

Models are Spark ML pipelines, trained and applied as distributed jobs. The
propensity models learn from the bank's own history: features are computed
as of a past date and labelled with what happened by the report date, then
the fitted model scores features computed as of the report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators.rollups import transaction_order
from ledgerview.operators.scoring import global_positions
from ledgerview.session import checkpoint_dir

FEATURES = [
    "days_since_txn", "days_since_ix", "txns_90d", "log_value_90d", "txns_365d", "log_value_365d",
    "ix_90d", "log_balance_abs", "tenure_years", "savings", "cards", "total_products",
]
NO_ACTIVITY_DAYS = 3650.0


def features_as_of(customers: DataFrame, txns: DataFrame, interactions: DataFrame,
                   enrollments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per current customer, activity and holdings features using only events
    and accounts dated on or before ``as_of`` (one grouped pass per source)."""
    d = F.lit(as_of)
    t = txns.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") <= d))
    age = F.datediff(d, F.col("transaction_date"))
    ta = t.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_lt"),
        F.count_if(age < 90).alias("txns_90d"),
        F.sum(F.when(age < 90, F.col("transaction_abs_amount")).otherwise(F.lit(0.0))).alias("_v90"),
        F.count_if(age < 365).alias("txns_365d"),
        F.sum(F.when(age < 365, F.col("transaction_abs_amount")).otherwise(F.lit(0.0))).alias("_v365"),
        F.max_by("closing_balance", transaction_order()).alias("_bal"),
    )
    i = interactions.where(F.col("customer_id").isNotNull() & (F.col("interaction_date") <= d))
    ia = i.groupBy("customer_id").agg(
        F.max("interaction_date").alias("_li"),
        F.count_if(F.datediff(d, F.col("interaction_date")) < 90).alias("ix_90d"),
    )
    e = enrollments.where(F.col("customer_id").isNotNull() & (F.col("enrollment_date") <= d))
    ea = e.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("product_type") == "Savings").alias("savings"),
        F.count_if(F.col("product_type") == "Credit Card").alias("cards"),
    )
    base = customers.select("customer_id", "signup_date").join(ta, "customer_id", "left") \
        .join(ia, "customer_id", "left").join(ea, "customer_id", "left")
    none = F.lit(NO_ACTIVITY_DAYS)
    return base.select(
        "customer_id",
        F.coalesce(F.datediff(d, F.col("_lt")).cast("double"), none).alias("days_since_txn"),
        F.coalesce(F.datediff(d, F.col("_li")).cast("double"), none).alias("days_since_ix"),
        F.coalesce("txns_90d", F.lit(0)).cast("double").alias("txns_90d"),
        F.log1p(F.coalesce("_v90", F.lit(0.0))).alias("log_value_90d"),
        F.coalesce("txns_365d", F.lit(0)).cast("double").alias("txns_365d"),
        F.log1p(F.coalesce("_v365", F.lit(0.0))).alias("log_value_365d"),
        F.coalesce("ix_90d", F.lit(0)).cast("double").alias("ix_90d"),
        F.log1p(F.abs(F.coalesce("_bal", F.lit(0.0)))).alias("log_balance_abs"),
        F.coalesce(F.datediff(d, F.col("signup_date")) / F.lit(365.25), F.lit(0.0)).alias("tenure_years"),
        F.coalesce("savings", F.lit(0)).cast("double").alias("savings"),
        F.coalesce("cards", F.lit(0)).cast("double").alias("cards"),
        F.coalesce("total_products", F.lit(0)).cast("double").alias("total_products"),
    )


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           standardization=False),
    ])


def fit_classifier(training: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features; ``training`` has FEATURES and ``label``.

    Each stage reads the training set, so it is stored once, not summed up from events for each."""
    checkpoint_dir(training.sparkSession)
    return _classifier().fit(training.select(*FEATURES, "label").checkpoint())


def probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))


def ranked(df: DataFrame, score: str, rank_name: str) -> DataFrame:
    """Adds the 1-based rank by descending ``score`` (ties by id), computed with
    range-partitioned positions rather than a single-task global window. Scores are stored
    before they are ordered and joined with their ranks."""
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    pos = global_positions(df.select("customer_id", score), [F.col(score).desc(), F.col("customer_id").asc()],
                           "customer_id")
    return df.join(pos.select("customer_id", F.col("position").alias(rank_name)), "customer_id")


def last_activity_days(features: DataFrame) -> DataFrame:
    return features.select("customer_id", F.least("days_since_txn", "days_since_ix").alias("_d"))


def churn_training_set(customers, txns, interactions, enrollments, cfg: RunConfig, horizon_days: int = 180) -> DataFrame:
    """Customers not churned at ``report_date - horizon``, labelled 1 when churned
    (no activity for more than the churn window) at the report date."""
    start = cfg.report_date - dt.timedelta(days=horizon_days)
    past = features_as_of(customers, txns, interactions, enrollments, start)
    outcome = last_activity_days(features_as_of(customers, txns, interactions, enrollments, cfg.report_date))
    churn_days = cfg.churn_window_days
    eligible = past.where(F.least("days_since_txn", "days_since_ix") <= churn_days)
    return eligible.join(outcome, "customer_id").withColumn(
        "label", (F.col("_d") > churn_days).cast("double")).drop("_d")


def churn_propensity(customers, txns, interactions, enrollments, cfg: RunConfig) -> DataFrame:
    """Probability of becoming Churned within 180 days of the report date.

    Already-churned customers get probability 1.0. ``risk_rank`` orders all
    customers by descending probability (ties by id)."""
    model = fit_classifier(churn_training_set(customers, txns, interactions, enrollments, cfg))
    now = features_as_of(customers, txns, interactions, enrollments, cfg.report_date)
    scored = probability(model, now).join(last_activity_days(now), "customer_id")
    churned = F.col("_d") > cfg.churn_window_days
    out = scored.select(
        "customer_id",
        F.when(churned, F.lit(True)).otherwise(F.lit(False)).alias("already_churned"),
        F.when(churned, F.lit(1.0)).otherwise(F.col("score")).alias("churn_probability"),
    )
    return ranked(out, "churn_probability", "risk_rank")


def cross_sell_training_set(customers, txns, interactions, enrollments, cfg: RunConfig, horizon_days: int = 180) -> DataFrame:
    """Savers without a card at ``report_date - horizon``, labelled 1 when they
    enrolled a card by the report date."""
    start = cfg.report_date - dt.timedelta(days=horizon_days)
    past = features_as_of(customers, txns, interactions, enrollments, start)
    took = enrollments.where((F.col("product_type") == "Credit Card") & (F.col("enrollment_date") > F.lit(start))
                             & (F.col("enrollment_date") <= F.lit(cfg.report_date))).select("customer_id").distinct() \
        .withColumn("label", F.lit(1.0))
    eligible = past.where((F.col("savings") > 0) & (F.col("cards") == 0))
    return eligible.join(took, "customer_id", "left").fillna({"label": 0.0})


def cross_sell_propensity(profile: DataFrame, customers, txns, interactions, enrollments, cfg: RunConfig) -> DataFrame:
    """Likelihood to take a credit card for active savers without one, ranked."""
    model = fit_classifier(cross_sell_training_set(customers, txns, interactions, enrollments, cfg))
    targets = profile.where(F.col("is_active_customer") & F.col("has_savings") & ~F.col("has_credit_card")).select(
        "customer_id", "rfm_total_score")
    now = features_as_of(customers, txns, interactions, enrollments, cfg.report_date)
    scored = probability(model, now.join(targets.select("customer_id"), "customer_id"))
    out = targets.join(scored, "customer_id").select(
        "customer_id", "rfm_total_score", F.col("score").alias("card_propensity"))
    return ranked(out, "card_propensity", "propensity_rank")


RFM_CLUSTER_FEATURES = ["log_recency", "log_frequency", "log_monetary", "total_products", "has_cc", "has_sv"]


def rfm_cluster_features(profile: DataFrame) -> DataFrame:
    return profile.select(
        "customer_id",
        # Activity after the report date gives negative days, for which no logarithm exists.
        F.asinh(F.col("days_since_last_activity").cast("double")).alias("log_recency"),
        F.log1p(F.col("total_transactions").cast("double")).alias("log_frequency"),
        F.log1p("total_transaction_value").alias("log_monetary"),
        F.col("total_products").cast("double").alias("total_products"),
        F.col("has_credit_card").cast("double").alias("has_cc"),
        F.col("has_savings").cast("double").alias("has_sv"),
    )


def rfm_kmeans_segments(profile: DataFrame, k: int = 5, seed: int = 17) -> tuple[DataFrame, PipelineModel]:
    """Customers clustered on standardised recency, frequency, value and holdings.

    Returns ``customer_id, cluster, cluster_rank`` (clusters ranked by mean
    value, 1 highest) and the fitted model.
    """
    feats = rfm_cluster_features(profile)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RFM_CLUSTER_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]).fit(feats)
    assigned = model.transform(feats).select("customer_id", "cluster", "log_monetary")
    means = assigned.groupBy("cluster").agg(F.avg("log_monetary").alias("_m"))
    ranked = means.select("cluster", F.row_number().over(Window.orderBy(F.col("_m").desc(), "cluster")).alias("cluster_rank"))
    out = assigned.join(F.broadcast(ranked), "cluster").select("customer_id", "cluster", "cluster_rank")
    return out, model
