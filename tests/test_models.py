"""Tests that evaluate the models on holdout data and synthetic cases with known answers."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc

from stockwire import models
from stockwire.models.demand import compute_seasonal_index
from stockwire.models.segments import FEATURES
from stockwire.sources.tables import open_tables
from tests.builders import NOON, PharmacyBuilder
from tests.support import assert_same_rows, run_reference_sql, sort_rows, collect_sorted


def relative_squared_error(forecast_df):
    rows = np.array(
        collect_sorted(forecast_df, "actual_qty", "forecast_qty", "baseline_qty"),
        dtype=float,
    )
    actual, predicted, baseline = rows.T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return np.sum((predicted - actual) ** 2) / np.sum((baseline - actual) ** 2)


@pytest.mark.parametrize("model", [getattr(models, name) for name in models.__all__])
def test_models_handle_empty_and_messy_tables(spark, source, messy, model):
    assert model(spark, source({})).isEmpty()
    assert collect_sorted(model(spark, messy))


def test_forecast_outperforms_mean_baseline_on_holdout_weeks(spark, sample):
    forecast_df = models.demand_forecast(spark, sample)
    assert relative_squared_error(forecast_df) < 1
    assert_same_rows(
        forecast_df.drop("forecast_qty"), run_reference_sql("held_out_demand", sample)
    )


def test_forecast_has_no_holdout_leakage(spark, sample):
    tables = open_tables(spark, sample)
    training_tables = tables.replace(
        bill_docs=tables.bill_docs.where("busi_date < '2023-12-04'")
    )
    with_holdout, without_holdout = (
        collect_sorted(models.demand_forecast(spark, input_tables).drop("actual_qty"))
        for input_tables in (tables, training_tables)
    )
    assert with_holdout == without_holdout


def test_forecast_learns_weekly_seasonality_and_ignores_outlier(spark, source):
    shop = PharmacyBuilder()
    for day in (
        datetime(2023, 1, 1, 9) + timedelta(day_offset) for day_offset in range(365)
    ):
        shop.line(
            doc_id=shop.bill(busi_date=day), goods_qty=30 if day.weekday() > 4 else 10
        )
    shop.line(goods_qty=10**6)
    forecast = collect_sorted(
        models.demand_forecast(spark, source(shop)), "actual_qty", "forecast_qty"
    )
    assert all(
        predicted == pytest.approx(float(actual), abs=3)
        for actual, predicted in forecast
    )


def test_forecast_does_not_treat_recurring_spikes_as_outliers(spark, source):
    shop = PharmacyBuilder()
    for day_offset in range(365):
        bill_id = shop.bill(busi_date=datetime(2023, 1, 1, 9) + timedelta(day_offset))
        shop.line(doc_id=bill_id, goods_qty=2 if day_offset % 3 else 200)
    assert relative_squared_error(models.demand_forecast(spark, source(shop))) < 1.01


def test_segmentation_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr("stockwire.models.segments._FIRST_ITERATIONS", 1)
    monkeypatch.setattr("stockwire.models.segments._MOST_STARTS", 1)
    with pytest.raises(RuntimeError, match="no 4 stable segments"):
        models.store_segments(spark, sample)


def test_seasonal_index_is_flat_for_random_noise():
    noise = np.random.default_rng(0).poisson(2, 337).astype(float)
    assert compute_seasonal_index(noise, date(2023, 1, 1), 28) == pytest.approx(
        np.ones(28), abs=0.1
    )


def test_suggestions_outperform_exact_match_baseline(spark, sample):
    suggestions = models.code_suggestion(spark, sample).collect()
    assert all(
        (row.score is None) == (row.suggested_code is None) for row in suggestions
    )
    assert all(0 < row.score < 1 for row in suggestions if row.suggested_code)
    baseline = run_reference_sql("copied_codes", sample).fetchall()
    assert sort_rows([row[:3] for row in suggestions]) == sort_rows(
        [row[:3] for row in baseline]
    )

    def count_correct(rows):
        return sum(row[2] is not None and row[2] == row[3] for row in rows)

    assert count_correct(suggestions) > 1.3 * count_correct(baseline)


def test_suggestions_match_spelling_variants_without_label_leakage(spark, source):
    shop = PharmacyBuilder()
    for _ in range(3):
        shop.goods("A", goods_name="Brivolan tablet", goods_spec="5mg*12")
        shop.goods("B", goods_name="Brivolan tablet", goods_spec="50mg*12")
    expected = {
        shop.goods(None, goods_name=" BRIVOLAN  TABLET ", goods_spec="5MG×12"): "A",
        shop.goods(None, goods_name="Brivolan片", goods_spec="50 mg x 12"): "B",
        shop.goods(None, goods_name="Brvolan tablet (Maker)", goods_spec="5mg*12"): "A",
        shop.goods("WRONG", goods_name="Brivolan tablet", goods_spec="5mg*12"): "A",
        shop.goods("ALONE", goods_name="Quexat syrup", goods_spec="1ml"): None,
    }
    suggestions_df = models.code_suggestion(spark, source(shop))
    suggested_codes = dict(collect_sorted(suggestions_df, "goods_id", "suggested_code"))
    assert {goods_id: suggested_codes[goods_id] for goods_id in expected} == expected


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_stores_are_assigned_to_nearest_centroid(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    segments_df = models.store_segments(spark, source_dir)
    assert_same_rows(
        segments_df.drop("segment"), run_reference_sql("selling_patterns", source_dir)
    )
    rows = np.array(collect_sorted(segments_df, "segment", *FEATURES))
    segments = rows[:, 0].astype(int)
    points = rows[:, 1:]
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances[np.arange(len(points)), segments] == pytest.approx(
        distances.min(axis=1)
    )


def test_segment_count_is_capped_by_distinct_feature_vectors(spark, source):
    shop = PharmacyBuilder()
    for store_id in range(6):
        shop.bill(retail_id=store_id, yb_pay_flag=store_id >= 4)
    segments = collect_sorted(
        models.store_segments(spark, source(shop)), "store_id", "segment"
    )
    assert [segment for _, segment in segments] == [0, 0, 0, 0, 1, 1]


def test_injected_anomalies_score_highest_with_expected_reason(spark, source):
    # All card numbers and personal data are synthetic.
    shop, rng = PharmacyBuilder(), random.Random(4)

    def add_claim(hour=None, quantity=None, **overrides):
        timestamp = NOON.replace(hour=hour or rng.randint(9, 18))
        defaults = {
            "medical_insurance_no": f"M{len(shop['bill_docs'])}",
            "yb_pay_money": 20,
        }
        bill_id = shop.claim(busi_date=timestamp, **defaults | overrides)
        quantity = quantity or rng.randint(1, 3)
        shop.line(doc_id=bill_id, goods_qty=quantity, unit_price=10, real_money=20)
        return bill_id

    for _ in range(1000):
        add_claim()
    expected_reasons = {
        add_claim(yb_pay_money=5000): "account_money",
        add_claim(quantity=200): "relative_quantity",
        add_claim(hour=3): "hour",
        **{
            add_claim(medical_insurance_no="lent"): "card_bills_that_day"
            for _ in range(3)
        },
    }
    scores_df = models.claim_anomaly_scores(spark, source(shop))
    assert scores_df.count() == len(shop["bill_docs"])
    top_scores_df = scores_df.orderBy(desc("anomaly_score")).limit(
        len(expected_reasons)
    )
    assert (
        dict(collect_sorted(top_scores_df, "doc_id", "main_reason")) == expected_reasons
    )
