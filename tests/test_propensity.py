"""Learned scores: held-out accuracy of the propensity models, and k-means
assignments checked against a brute-force nearest-centre search."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerview.operators import propensity as PR
from ledgerview.plans import jobs
from tests.conftest import data_dir


def _held_out_auc(training):
    training = training.cache()
    fold = F.xxhash64("customer_id") % 5 == 0
    model = PR.fit_classifier(training.where(~fold))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(training.where(fold)))


def test_churn_model_beats_chance_on_held_out_customers(spark):
    s = jobs.state(spark, data_dir("sf0.01"))
    assert _held_out_auc(PR.churn_training_set(*jobs._model_inputs(s), s.cfg)) > 0.8


def test_cross_sell_model_beats_chance_on_held_out_customers(spark):
    s = jobs.state(spark, data_dir("sf0.01"))
    assert _held_out_auc(PR.cross_sell_training_set(*jobs._model_inputs(s), s.cfg)) > 0.6


def test_churn_scores_cover_every_customer_with_a_full_ranking(spark):
    root = data_dir("sf0.01")
    out = jobs.churn_propensity(spark, root).collect()
    assert len(out) == jobs.current_customers(spark, root).count()
    ranks = sorted(r["risk_rank"] for r in out)
    assert ranks == list(range(1, len(out) + 1))
    by_rank = sorted(out, key=lambda r: r["risk_rank"])
    assert all(a["churn_probability"] >= b["churn_probability"] for a, b in zip(by_rank, by_rank[1:]))
    assert all(r["churn_probability"] == 1.0 for r in out if r["already_churned"])


def test_kmeans_assigns_nearest_centre(spark):
    profile = jobs.state(spark, data_dir("sf0.01")).profile
    out, model = PR.rfm_kmeans_segments(profile)
    scaled = model.stages[1].transform(model.stages[0].transform(PR.rfm_cluster_features(profile)))
    rows = scaled.select("customer_id", "features").collect()
    centres = np.array(model.stages[2].clusterCenters())
    assigned = {r["customer_id"]: r["cluster"] for r in out.collect()}
    assert len(assigned) == len(rows)
    for r in rows:
        d = ((centres - np.array(r["features"].toArray())) ** 2).sum(axis=1)
        assert np.isclose(d[assigned[r["customer_id"]]], d.min())


def test_features_are_summed_up_without_sorting_events(spark, capsys):
    frames = [spark.createDataFrame([], schema) for schema in (
        "customer_id bigint, signup_date date",
        "customer_id bigint, transaction_id bigint, transaction_ts timestamp, transaction_date date, "
        "transaction_abs_amount double, closing_balance double",
        "customer_id bigint, interaction_date date",
        "customer_id bigint, product_type string, enrollment_date date")]
    PR.features_as_of(*frames, dt.date(2025, 7, 1)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
