"""Validate approximate aggregates against exact results and models against held-out data."""

import math
import re
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, min_by

from ratehouse.models import anomalies, forecast, imputation, repricing, segments
from ratehouse.operators.ordered import WHOLE_GROUP_ROWS_CONF
from ratehouse.plans import models, models_sql, quality, quality_sql
from ratehouse.plans.models import TRAIN_BEFORE
from ratehouse.schemas import QUOTES
from ratehouse.sources.lake import read_table
from ratehouse.sources.scratch import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
    to_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def quotes(spark, small_dir):
    return read_table(spark, small_dir, "bronze_quotes")


def perturb_prices(quotes, price_col: str, condition: str):
    """Scale `price_col` by a row-dependent factor in the rows matching `condition`."""
    return quotes.withColumn(
        price_col, expr(f"{price_col} * if({condition}, 0.9 + quote_id % 7 / 100, 1)")
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = to_sorted_tuples(quality.approx_distinct_updates(spark, data_dir))
    exact = to_sorted_tuples(run_sql(quality_sql.EXACT_DISTINCT_UPDATES, data_dir))
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.05, abs=3)


def test_approx_spread_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    estimates = to_sorted_tuples(quality.approx_spread_quantiles(spark, data_dir))
    exact = to_sorted_tuples(run_sql(quality_sql.SORTED_SPREADS, data_dir))
    assert [row[:3] for row in estimates] == [(*row[:2], len(row[2])) for row in exact]
    for (_, _, n, *quantiles), (_, _, spreads) in zip(estimates, exact):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(spreads) == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


def test_every_held_out_close_has_valid_forecast_interval(spark, data_dir):
    result = models.forecast_next_close(spark, data_dir)
    assert_matches_sql(
        result.select(result.columns[:5]), models_sql.HELD_OUT_CLOSES, data_dir
    )
    assert all(
        0 < low <= predicted <= high < math.inf
        for *_, predicted, low, high in to_sorted_tuples(result)
    )


def test_forecast_beats_naive_baseline_with_about_80_percent_coverage(
    spark, sample_dir
):
    predictions = models.forecast_next_close(spark, sample_dir).toArrow().to_pandas()
    assert (
        0.72
        < predictions.close_venta.between(
            predictions.low_venta, predictions.high_venta
        ).mean()
        < 0.88
    )
    errors = (
        predictions[["forecast_venta", "previous_venta"]]
        .div(predictions.close_venta, axis=0)
        .sub(1)
        .abs()
    )
    assert errors.forecast_venta.median() <= errors.previous_venta.median()


def test_forecast_has_no_lookahead_leakage(quotes):
    perturbed_df = perturb_prices(
        quotes, "venta", "fecha_actualizacion >= '2024-02-21'"
    )
    before, after = (
        forecast.backtest(source, TRAIN_BEFORE)
        .where(col("fecha") <= date(2024, 2, 21))
        .drop("close_venta")
        for source in (quotes, perturbed_df)
    )
    assert_rows(after, to_sorted_tuples(before))


def test_every_held_out_update_has_valid_probability(spark, data_dir):
    result = models.predict_price_change(spark, data_dir)
    assert_matches_sql(
        result.drop("change_probability"), models_sql.HELD_OUT_UPDATES, data_dir
    )
    assert all(0 <= row[-1] <= 1 for row in to_sorted_tuples(result))


def test_change_probabilities_beat_constant_baseline(spark, sample_dir):
    predictions = models.predict_price_change(spark, sample_dir).toArrow().to_pandas()
    assert (
        (predictions.change_probability - predictions.changed) ** 2
    ).mean() < 0.8 * predictions.changed.var()


def test_change_probability_has_no_target_leakage(quotes):
    cutoff_filter = "fecha_actualizacion >= '2024-02-21'"
    first_updates_df = (
        repricing.build_update_examples(quotes)
        .where(cutoff_filter)
        .groupBy("casa", "moneda")
        .agg(min_by("quote_id", "fecha_actualizacion").alias("quote_id"))
    )
    before, after = (
        repricing.backtest(source, TRAIN_BEFORE)
        .join(first_updates_df, "quote_id", "semi")
        .drop("changed")
        for source in (quotes, perturb_prices(quotes, "venta", cutoff_filter))
    )
    assert not before.isEmpty()
    assert_rows(after, to_sorted_tuples(before))


def test_every_missing_or_held_out_buy_price_is_imputed(spark, data_dir):
    result = models.impute_buy_price(spark, data_dir)
    assert_matches_sql(
        result.drop("estimated_compra"), models_sql.BUY_PRICES_TO_ESTIMATE, data_dir
    )
    assert all(0 < row[-1] < math.inf for row in to_sorted_tuples(result))


def test_buy_price_imputation_beats_fixed_ratio_baseline(spark, sample_dir):
    predictions = (
        models.impute_buy_price(spark, sample_dir).toArrow().to_pandas().dropna()
    )
    baseline = (
        predictions.venta * (predictions.known_compra / predictions.venta).median()
    )
    error = (predictions.estimated_compra / predictions.known_compra - 1).abs()
    baseline_error = (baseline / predictions.known_compra - 1).abs()
    assert error.median() < 0.2 * baseline_error.median()


def test_buy_price_imputation_has_no_holdout_leakage(quotes):
    before, after = (
        imputation.backtest(source, TRAIN_BEFORE).drop("known_compra")
        for source in (
            quotes,
            perturb_prices(quotes, "compra", f"run_at >= '{TRAIN_BEFORE}'"),
        )
    )
    assert_rows(after, to_sorted_tuples(before))


def test_segment_features_match_sql_and_clusters_are_compact(spark, data_dir):
    result = models.series_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), models_sql.SERIES_STYLES, data_dir)

    assignments = result.toArrow().to_pandas()
    features = assignments[["median_spread", "change_share"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(assignments.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.4 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("spreads", [[0.1], [0.1, 0.1], [0.1, 0.1, 0.2]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, spreads):
    features_df = create_df(
        spark, [(s, 0.5) for s in spreads], "median_spread double, change_share double"
    )
    assert len({row.segment for row in segments.segment(features_df).collect()}) == len(
        set(spreads)
    )


def test_only_injected_anomalies_are_labeled(spark):
    rng, start = Random(13), datetime(2024, 1, 1)
    rows = []
    for quote_id in range(900):
        polled_at = start + timedelta(hours=quote_id // 3)
        sell_price = 1000 + rng.gauss(0, 5)
        updated_at = polled_at - timedelta(minutes=rng.randrange(50))
        rows.append(
            dict(
                quote_id=quote_id,
                casa=f"c{quote_id % 3}",
                moneda="USD",
                run_at=polled_at,
            )
            | dict(
                compra=sell_price * 0.97,
                venta=sell_price,
                fecha_actualizacion=updated_at,
            )
        )
    # Inject synthetic anomalies into otherwise normal quotes.
    injected = {
        10: ("mistyped_price", {"venta": 10_000.0}),
        20: ("mistyped_price", {"venta": -1000.0}),
        30: ("swapped_prices", {"compra": 1000.0, "venta": 970.0}),
        40: ("odd_spread", {"compra": 97.0}),
        50: ("wrong_clock", {"fecha_actualizacion": datetime(1970, 1, 1)}),
        60: (
            "wrong_clock",
            {"fecha_actualizacion": rows[60]["run_at"] + timedelta(hours=3)},
        ),
        70: (None, {"venta": math.nan, "compra": None, "fecha_actualizacion": None}),
    }
    for quote_id, (_, overrides) in injected.items():
        rows[quote_id] |= overrides
    frozen_ids = range(600, 690, 3)
    for quote_id in frozen_ids:
        rows[quote_id] |= {"compra": 970.0, "venta": 1000.0}

    scored_df = materialize(
        anomalies.score_quotes(create_df(spark, rows, QUOTES)), "scores"
    )
    labels = dict(to_sorted_tuples(scored_df.select("quote_id", "suspicion")))
    assert (
        len(labels)
        == scored_df.where("anomaly_score BETWEEN 0 AND 100").count()
        == len(rows)
    )
    assert {n: labels[n] for n in injected} == {
        n: label for n, (label, _) in injected.items()
    }
    assert labels[frozen_ids[1]] is None and labels[frozen_ids[-1]] == "frozen_price"
    assert not any(
        label
        for n, label in labels.items()
        if n not in injected and n not in frozen_ids
    )


def test_quotes_are_shuffled_once_when_profiles_exceed_broadcast_threshold(spark):
    rng = Random(5)
    polled_at = datetime(2024, 1, 2, 12)
    rows = [
        dict(
            quote_id=quote_id, casa=f"c{quote_id // 2}", moneda="USD", run_at=polled_at
        )
        | dict(compra=rng.uniform(900, 950), venta=rng.uniform(950, 1000))
        | dict(fecha_actualizacion=polled_at - timedelta(seconds=quote_id))
        for quote_id in range(4000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        scored_df = anomalies.score_quotes(create_df(spark, rows, QUOTES))
        assert len(re.findall(r"\bExchange ", get_physical_plan(scored_df))) == 1
        assert_rows(
            scored_df.select("quote_id"), [(quote_id,) for quote_id in range(4000)]
        )


@pytest.mark.parametrize("whole_group_rows", ["1", "20000"])
def test_frozen_score_is_assigned_to_every_quote_of_an_update(spark, whole_group_rows):
    rng, start = Random(7), datetime(2024, 1, 1)
    times = [None, *(start + timedelta(hours=hour) for hour in range(70))]
    prices = [10.0] * 8 + [11.0, 0.0, math.nan, None]
    rows = [
        dict(quote_id=quote_id, casa=rng.choice("aaab"), moneda="USD", run_at=times[-1])
        | dict(venta=rng.choice(prices), fecha_actualizacion=rng.choice(times))
        for quote_id in range(-150, 150)
    ]
    rows += rows[::7]

    expected = {}
    for casa in "ab":
        valid_rows = [
            row for row in rows if row["casa"] == casa and row["venta"] in (10.0, 11.0)
        ]
        sorted_rows = sorted(valid_rows, key=lambda row: row["quote_id"])
        price_at = {row["fecha_actualizacion"]: row["venta"] for row in sorted_rows}
        repeats, prev_time = {}, None
        for time in sorted(filter(None, price_at)):
            repeats[time] = (
                repeats[prev_time] + 1
                if prev_time and price_at[prev_time] == price_at[time]
                else 0
            )
            prev_time = time
        rate = -math.log1p(-list(repeats.values()).count(0) / (len(repeats) + 1))
        expected |= {
            (casa, time): math.sqrt(2 * n * rate) for time, n in repeats.items()
        }

    with settings(spark, {WHOLE_GROUP_ROWS_CONF: whole_group_rows}):
        assert_rows(
            anomalies.score_quotes(create_df(spark, rows, QUOTES)).select(
                "quote_id", "frozen_score"
            ),
            [
                (
                    row["quote_id"],
                    expected.get((row["casa"], row["fecha_actualizacion"]), 0.0),
                )
                for row in rows
            ],
        )
