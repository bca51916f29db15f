"""Tests for the ML models: accuracy on held-out data and absence of target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, query
from tests.rows import (
    ITEM_ROW_SCHEMA,
    at,
    bill,
    make_df,
    item,
    to_sorted_tuples,
    write_tables,
)
from tillbook.models.forecast import forecast_month, store_spend_forecast
from tillbook.models.issuer_inference import infer_issuers, unknown_issuer_inference
from tillbook.models.segments import (
    segment_stores,
    build_store_profiles,
    store_segments,
)
from tillbook.models.suspicion import (
    SIGNAL_WEIGHTS,
    compute_suspicion_scores,
    suspicious_bill_scores,
)
from tillbook.models.type_classifier import expense_type_classifier
from tillbook.operators.duckdb_sql import COUNTED_ITEMS, CURRENT_ITEMS, ELIGIBLE_BILLS
from tillbook.schemas import BILL_SCHEMA, LANDED_BILL_SCHEMA

TRAINING_CUTOFF = datetime(2021, 3, 1)
BEFORE_CUTOFF = datetime(2021, 1, 1)


def most_common(counts: Counter) -> str:
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.mark.parametrize(
    "job",
    [
        expense_type_classifier,
        unknown_issuer_inference,
        store_spend_forecast,
        store_segments,
        suspicious_bill_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def description(row: dict) -> tuple:
    return tuple(row[name] or "" for name in ("name", "issuer", "unit"))


def check_type_suggestions(spark, data_dir: str) -> tuple[dict, list[dict], list[dict]]:
    """Validate the predictions and return (types by description, training rows, held-out rows)."""
    training_rows, inference_rows = [], []
    for row in pq.read_table(f"{data_dir}/bills_items.parquet").to_pylist():
        is_training_row = row["type"] != "none" and row["updated_at"] < TRAINING_CUTOFF
        (training_rows if is_training_row else inference_rows).append(row)
    predictions = to_sorted_tuples(expense_type_classifier(spark, data_dir))
    assert [row[:3] for row in predictions] == sorted(
        set(map(description, inference_rows))
    )
    assert {row[3] for row in predictions} <= {row["type"] for row in training_rows}
    assert all(0 <= row[4] <= 1 for row in predictions)
    held_out = [row for row in inference_rows if row["type"] != "none"]
    return {row[:3]: row[3] for row in predictions}, training_rows, held_out


def test_type_classifier_handles_edge_case_items(spark, odd_dir):
    assert check_type_suggestions(spark, odd_dir)[0]


def test_type_classifier_beats_per_name_majority_baseline(spark, sample_dir):
    predictions, training_rows, held_out = check_type_suggestions(spark, sample_dir)
    counts_by_name = defaultdict(Counter)
    overall_counts = Counter(row["type"] for row in training_rows)
    for row in training_rows:
        counts_by_name[row["name"]][row["type"]] += 1

    def compute_accuracy_gain(rows: list[dict]) -> float:
        model_hits = sum(predictions[description(row)] == row["type"] for row in rows)
        baseline_hits = sum(
            most_common(counts_by_name.get(row["name"], overall_counts)) == row["type"]
            for row in rows
        )
        return (model_hits - baseline_hits) / len(rows)

    assert compute_accuracy_gain(held_out) >= 0
    assert (
        compute_accuracy_gain(
            [row for row in held_out if row["name"] not in counts_by_name]
        )
        > 0.1
    )


def test_type_classifier_trains_only_on_labels_before_cutoff(spark, tmp_path):
    rows = [
        item(1, updated_at=BEFORE_CUTOFF),
        *[item(2, type="rent", updated_at=TRAINING_CUTOFF)] * 9,
    ]
    predictions = expense_type_classifier(
        spark, write_tables(tmp_path, bills_items=rows)
    )
    assert to_sorted_tuples(predictions) == [("rice", "Market", "kg", "inventory", 1.0)]


def compute_issuer_accuracies(spark, data_dir: str) -> tuple[float, float]:
    """Validate the predictions and return the model and per-store majority baseline accuracies."""
    headers_sql = f"""
        SELECT bill_id, min(store_id), min(issuer), min(updated_at) FROM {CURRENT_ITEMS}
        GROUP BY bill_id ORDER BY bill_id"""
    training_counts = defaultdict(Counter)
    inference_rows = []
    for bill_id, store, issuer, updated_at in query(data_dir, headers_sql):
        is_known = issuer not in (None, "", "unknown")
        if is_known and updated_at < TRAINING_CUTOFF:
            training_counts[store][issuer] += 1
        else:
            inference_rows.append((bill_id, store, is_known, issuer))
    expected = [row for row in inference_rows if row[1] in training_counts]
    predictions = to_sorted_tuples(unknown_issuer_inference(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]
    assert all(issuer in training_counts[store] for _, store, _, issuer in predictions)
    hits = [
        (prediction[3] == issuer, most_common(training_counts[store]) == issuer)
        for prediction, (_, store, is_known, issuer) in zip(predictions, expected)
        if is_known
    ]
    return tuple(np.mean(hits, axis=0))


def test_issuer_inference_handles_edge_case_bills(spark, odd_dir):
    assert compute_issuer_accuracies(spark, odd_dir)[0] > 0


def test_issuer_inference_beats_per_store_majority_baseline(spark, sample_dir):
    model_accuracy, baseline_accuracy = compute_issuer_accuracies(spark, sample_dir)
    assert model_accuracy >= baseline_accuracy + 0.1


def test_item_name_matching_issuer_does_not_leak_label(spark):
    majority_rows = [item(bill_id, updated_at=BEFORE_CUTOFF) for bill_id in (1, 2)]
    minority_row = item(3, issuer="Bakery", name="bakery", updated_at=BEFORE_CUTOFF)
    items = make_df(
        spark,
        ITEM_ROW_SCHEMA,
        [*majority_rows, minority_row, item(4, issuer="Bakery", name="Bakery")],
    )
    assert to_sorted_tuples(infer_issuers(items, TRAINING_CUTOFF)) == [
        (4, 1, True, "Market")
    ]


def compute_forecast_errors(spark, data_dir: str) -> tuple[float, float]:
    """Validate the forecasts and return the MAE of the model and of the recent-mean baseline."""
    expected_sql = f"""
        SELECT store_id, round(sum(total) FILTER (month < '2021-04-01') / 3, 2) AS recent_mean,
            round(coalesce(sum(total) FILTER (month = '2021-04-01'), 0), 2)
        FROM {COUNTED_ITEMS} WHERE month BETWEEN '2021-01-01' AND '2021-04-01'
        GROUP BY store_id HAVING recent_mean IS NOT NULL"""
    rows = to_sorted_tuples(store_spend_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], query(data_dir, expected_sql))
    _, recent_mean, actual, forecast = np.array(rows).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    return np.abs(forecast - actual).mean(), np.abs(recent_mean - actual).mean()


def test_forecast_handles_edge_case_stores(spark, odd_dir):
    assert math.isfinite(compute_forecast_errors(spark, odd_dir)[0])


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecast_beats_recent_mean_baseline(spark, request, tables):
    model_mae, baseline_mae = compute_forecast_errors(
        spark, request.getfixturevalue(tables)
    )
    assert model_mae <= baseline_mae


def test_forecast_learns_growth_without_leaking_target_month(spark):
    months = [date(2020, month, 1) for month in range(1, 13)]
    history = [
        item(1, store_id=store, date=month_start, total=store * 1.2**month_index)
        for store in range(100, 120)
        for month_index, month_start in enumerate(months)
    ]
    target_month_row = item(2, store_id=100, date=date(2021, 1, 9), total=1e9)
    forecasts = forecast_month(
        make_df(spark, ITEM_ROW_SCHEMA, [*history, target_month_row]), date(2021, 1, 1)
    )
    for store, forecast in to_sorted_tuples(forecasts, "store_id", "forecast"):
        assert forecast == pytest.approx(store * 1.2**12, rel=0.01)


def test_forecast_trains_on_a_single_store_and_on_old_history(spark):
    def run_forecast(*extra_rows: dict) -> float:
        growing_rows = [
            item(1, date=date(2020, n, 1), total=100.0 * 2 ** (n - 9))
            for n in range(9, 13)
        ]
        items = make_df(spark, ITEM_ROW_SCHEMA, [*growing_rows, *extra_rows])
        return forecast_month(items, date(2021, 1, 1)).first().forecast

    declining_rows = [
        item(2, store_id=2, date=date(2010, n, 1), total=1e5 / 2**n)
        for n in range(1, 9)
    ]
    assert run_forecast() == pytest.approx(1600, rel=0.1)
    assert run_forecast(*declining_rows) < 800


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_inertia(points: np.ndarray, n_init: int = 200) -> float:
    """Return the lowest k-means inertia (k=5) over `n_init` random initializations."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = rng.permutation(points)[:5]
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segment_inertia_is_close_to_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    spend_by_type_sql = f"""
        PIVOT (SELECT store_id, hex(type) AS kind, total FROM {COUNTED_ITEMS} WHERE total > 0)
        ON kind USING coalesce(sum(total), 0) ORDER BY store_id"""
    spend_by_type = np.array(query(data_dir, spend_by_type_sql))
    stores, spend, labels = np.array(
        to_sorted_tuples(store_segments(spark, data_dir))
    ).T
    assert stores.tolist() == spend_by_type[:, 0].tolist() and set(labels) == set(
        range(5)
    )
    assert spend == pytest.approx(spend_by_type[:, 1:].sum(axis=1), abs=0.01)
    profiles = spend_by_type[:, 1:] / spend[:, None]
    assert 0.85 * compute_inertia(profiles, labels) <= best_kmeans_inertia(profiles)


def test_stores_with_identical_spend_profiles_share_a_segment(spark):
    type_mixes = [("rent", "none"), ("rent", "rent"), ("inventory", "none")]
    rows = [
        item(1, store_id=store, type=expense_type, total=0.1 * store)
        for store in range(1, 13)
        for expense_type in type_mixes[store % 3]
    ]
    segments = to_sorted_tuples(
        segment_stores(make_df(spark, ITEM_ROW_SCHEMA, rows)), "store_id", "segment"
    )
    assert len({(store % 3, segment) for store, segment in segments}) == 3
    assert len({segment for _, segment in segments}) == 3


def test_store_profiles_raise_when_max_types_is_exceeded(spark):
    items = make_df(
        spark, ITEM_ROW_SCHEMA, [item(1, type="rent", total=30.0), item(2, type="none")]
    )
    assert to_sorted_tuples(build_store_profiles(items, max_types=2)) == [
        (1, 40.0, [0.25, 0.75])
    ]
    with pytest.raises(ValueError, match="more than 1 expense types"):
        build_store_profiles(items, max_types=1)


def test_every_eligible_edge_case_bill_is_scored(spark, odd_dir):
    scores = to_sorted_tuples(
        suspicious_bill_scores(spark, odd_dir), "id", "score", *SIGNAL_WEIGHTS
    )
    eligible_ids = query(odd_dir, f"SELECT id FROM {ELIGIBLE_BILLS} ORDER BY id")
    assert [row[:1] for row in scores] == eligible_ids
    assert all(0 <= value <= 1 for row in scores for value in row[1:])


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def make_bill(
        bill_id: int, name="rice", price=10.0, total=10.0, **overrides
    ) -> dict:
        items_json = f'[{{"name":"{name}","price":{price},"total":{total}}}]'
        return (
            bill(bill_id, items=items_json, price=total, total_price=total) | overrides
        )

    normal_bills = [
        make_bill(bill_id, price=9.0 + bill_id % 3, total=9.0 + bill_id % 3)
        for bill_id in range(100)
    ]
    anomalies = {
        "unusual_total": make_bill(101, total=9000.0),
        "unusual_price": make_bill(102, price=1000.0),
        "items_mismatch": make_bill(103) | {"price": 90.0},
        "edited": make_bill(104),
        "rare_issuer": make_bill(105, issuer="Never Seen"),
        "new_items": make_bill(106, name="speedboat"),
    }
    bills = make_df(spark, BILL_SCHEMA, [*normal_bills, *anomalies.values()])
    landed = make_df(
        spark,
        LANDED_BILL_SCHEMA,
        [*normal_bills, make_bill(104, total=1.0, updated_at=at(1))],
    )
    top_scores = (
        compute_suspicion_scores(bills, landed)
        .orderBy("score", ascending=False)
        .take(len(anomalies))
    )
    id_by_reason = {row.main_reason: row.id for row in top_scores}
    assert id_by_reason == {reason: row["id"] for reason, row in anomalies.items()}
