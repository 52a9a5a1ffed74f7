"""Test model quality against actual outcomes and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from martwright.models.anomalies import unusual_activity_detection
from martwright.models.categories import category_imputation
from martwright.models.customer_outlook import (
    churn_prediction,
    customer_spend_prediction,
)
from martwright.models.demand import FORECAST_START, category_demand_forecast
from martwright.models.recommendations import product_recommendations
from martwright.models.segments import customer_segments
from martwright.settings import CUTOFF_DATE
from martwright.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
)
from tests.samples import Change, parse_batch, write_feeds
from tests.support import to_multiset, run_reference_sql, format_rows

NOW = datetime(2024, 1, 31)

VALID_RECORDS = {
    CUSTOMERS: "valid_customers",
    PRODUCTS: "valid_products",
    ORDERS: "valid_orders",
    ORDER_ITEMS: "valid_lines",
    USER_ACTIVITY: "valid_activities",
}


def read_valid_as_inserts(data_dir, predicate=lambda record: True):
    """Return the valid records that match `predicate` as one batch of inserts per feed."""
    return {
        feed: [
            Change(tuple(str(record[column]) for column in feed.columns), NOW)
            for record in filter(predicate, run_reference_sql(name, data_dir))
        ]
        for feed, name in VALID_RECORDS.items()
    }


def purchases(data_dir):
    """Return the products each valid customer bought before the cutoff and on or after it."""
    customer_ids = {
        row["customer_id"] for row in run_reference_sql("valid_customers", data_dir)
    }
    past, future = defaultdict(set), defaultdict(set)
    for sale in run_reference_sql("valid_sales", data_dir):
        if sale["customer_id"] in customer_ids:
            period = past if sale["order_date"] < CUTOFF_DATE else future
            period[sale["customer_id"]].add(sale["product_id"])
    return past, future


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, medium_dir):
    buyers = churn_prediction(spark, medium_dir).toPandas()
    churned, retained = (
        buyers.churn_probability[buyers.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 >= 0.75
    assert buyers.churn_probability.between(0, 1).all()
    assert buyers.churn_probability.mean() == pytest.approx(
        buyers.churned.mean(), abs=0.1
    )


def test_predicted_spend_correlates_with_actual_spend(spark, medium_dir):
    buyers = customer_spend_prediction(spark, medium_dir).toPandas()
    actual = buyers.actual_spend.astype(float)
    assert actual.rank().corr(buyers.predicted_spend.rank()) >= 0.35
    assert 0.5 <= buyers.predicted_spend.sum() / actual.sum() <= 2


def test_label_window_covers_ninety_days_from_cutoff(spark, tmp_path):
    order_dates = {
        "a": "2023-10-31",
        "b": "2023-11-01",
        "c": "2024-01-29",
        "d": "2024-01-30",
    }
    orders = [
        f"{c}1,{c},2023-10-01,1;{c}2,{c},{day},5" for c, day in order_dates.items()
    ]
    feeds = {
        CUSTOMERS: parse_batch(NOW, ";".join(f"{c},name,,2020-01-01" for c in "abcde")),
        ORDERS: parse_batch(
            NOW, ";".join([*orders, "e1,e,2023-11-01,1", "f1,f,2023-01-01,1"])
        ),
    }
    data_dir = write_feeds(tmp_path, feeds)
    churn_labels = format_rows(
        churn_prediction(spark, data_dir), "customer_id", "churned"
    )
    assert churn_labels == ["a|True", "b|False", "c|False", "d|True"]
    spend_labels = format_rows(
        customer_spend_prediction(spark, data_dir), "customer_id", "actual_spend"
    )
    assert spend_labels == ["a|0.00", "b|5.00", "c|5.00", "d|0.00"]


@pytest.mark.parametrize("size", [14, 20])
def test_models_fit_small_sample_with_outlier_account_and_no_activity(
    spark, tmp_path, size
):
    """Regular customers order monthly and the others once, so classes are perfectly separable."""
    months = {f"regular{n}": range(1, 11) for n in range(size)}
    months |= {f"once{n}": [2] for n in range(size)}
    months["guest"] = [*range(1, 11)] * 300
    orders = [
        f"{c}-{n},{c},2023-{m:02}-15,10"
        for c in months
        for n, m in enumerate(months[c])
    ]
    customers = [f"{customer},name,,2020-01-01" for customer in months]
    feeds = {
        CUSTOMERS: parse_batch(NOW, ";".join(customers)),
        ORDERS: parse_batch(NOW, ";".join(orders)),
    }
    data_dir = write_feeds(tmp_path, feeds)

    churn = dict(churn_prediction(spark, data_dir).drop("churned").collect())
    assert 0 <= churn["guest"] < churn["regular0"] < 0.2 and 0.8 < churn["once0"] <= 1
    spend = dict(
        customer_spend_prediction(spark, data_dir).drop("actual_spend").collect()
    )
    assert spend["once0"] < spend["regular0"] == pytest.approx(30, rel=0.5)
    assert spend["guest"] == pytest.approx(9_000, rel=0.5)


def test_churn_model_trains_on_two_buyers(spark, tmp_path):
    orders = "1,once,2023-02-15,5;" + ";".join(
        f"{m},often,2023-{m:02}-15,5" for m in range(2, 11)
    )
    customers = parse_batch(NOW, "once,name,,2020-01-01;often,name,,2020-01-01")
    data_dir = write_feeds(
        tmp_path, {CUSTOMERS: customers, ORDERS: parse_batch(NOW, orders)}
    )
    churn = dict(churn_prediction(spark, data_dir).drop("churned").collect())
    assert churn["often"] < 0.5 < churn["once"]


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    buyers = customer_segments(spark, medium_dir).toPandas()
    log_rfm = np.log1p(buyers[["recency_days", "frequency", "monetary"]].astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.monetary.idxmax() == 4
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert distances[buyers.index, buyers.segment].sum() <= 0.35 * features.size


@pytest.mark.parametrize(
    "amounts", [[1], [1] * 60 + [2, 2], [1] * 60 + [2, 3, 4, 9_000_000]]
)
def test_low_cardinality_input_yields_one_segment_per_distinct_point(
    spark, tmp_path, amounts
):
    feeds = {
        CUSTOMERS: parse_batch(
            NOW, ";".join(f"{n},name,,2020-01-01" for n, _ in enumerate(amounts))
        ),
        ORDERS: parse_batch(
            NOW, ";".join(f"{n},{n},2023-01-01,{a}" for n, a in enumerate(amounts))
        ),
    }
    segments_df = customer_segments(spark, write_feeds(tmp_path, feeds)).select(
        "segment", "monetary"
    )
    assert sorted(set(segments_df.collect())) == list(enumerate(sorted(set(amounts))))


@pytest.mark.parametrize(
    ("folder", "factor"), [("messy_dir", 1), ("medium_dir", 1), ("large_dir", 1.1)]
)
def test_recommendations_are_unseen_complete_and_meet_popularity_baseline(
    spark, request, folder, factor
):
    data_dir = request.getfixturevalue(folder)
    past, future = purchases(data_dir)
    buyer_counts = Counter(
        product for purchased in past.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)

    hits = baseline_hits = 0
    for customer, purchased in past.items():
        rows, candidates = recommendations.pop(customer, []), [
            p for p in best_sellers if p not in purchased
        ]
        recommended = {row.product_id for row in rows}
        scores = [row.score for row in rows]
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:10]
        )
        assert [row.position for row in rows] == list(range(1, len(recommended) + 1))
        assert scores == sorted(scores, reverse=True)
        hits += not future[customer].isdisjoint(recommended)
        baseline_hits += not future[customer].isdisjoint(candidates[:10])
    assert not recommendations
    assert hits >= factor * baseline_hits


@pytest.mark.parametrize(
    ("folder", "factor"), [("medium_dir", 0.9), ("large_dir", 0.8)]
)
def test_forecast_beats_trailing_average_baseline(spark, request, folder, factor):
    data_dir = request.getfixturevalue(folder)
    sales = pd.DataFrame(run_reference_sql("valid_sales", data_dir))
    recent_sales = sales[
        sales.order_date.between(date(2023, 12, 4), date(2023, 12, 31))
    ]
    holdout_sales = sales[sales.order_date.between(date(2024, 1, 1), date(2024, 1, 28))]
    forecast = category_demand_forecast(spark, data_dir).toPandas()
    baseline = forecast.category.map(
        recent_sales.groupby("category").quantity.sum() / 28
    ).fillna(0)

    assert (
        len(forecast)
        == 28 * sales[sales.order_date < FORECAST_START].category.nunique()
    )
    assert forecast.actual_units.sum() == holdout_sales.quantity.sum()
    errors = [
        (predicted - forecast.actual_units).abs().sum()
        for predicted in (forecast.forecast_units, baseline)
    ]
    assert errors[0] < factor * errors[1]


def test_category_imputation_beats_majority_class_baseline(spark, medium_dir):
    holdout = (
        category_imputation(spark, medium_dir).where("kind = 'HELD_OUT'").toPandas()
    )
    accuracy = (holdout.predicted_category == holdout.actual_category).mean()
    assert accuracy >= holdout.actual_category.value_counts(normalize=True).max() + 0.2


def test_imputes_only_products_whose_latest_record_has_no_category(spark, tmp_path):
    valid_products = "1,red pen,office,1;2,blue pen,office,1;3,red tent,camping,1;10,big tent,secret,1"
    edge_cases = "3,tent,,1;4, small TENT , ,x;6,???,,1;7,pen,,1;~7,pen,,1;8,,,1;9,pen,,1;9,pen,c,x"
    data_dir = write_feeds(
        tmp_path, {PRODUCTS: parse_batch(NOW, f"{valid_products};{edge_cases}")}
    )
    assert format_rows(category_imputation(spark, data_dir)) == [
        "10|HELD_OUT|big tent|Secret|Camping",
        "4|QUARANTINED|small TENT|-|Camping",
        "6|QUARANTINED|???|-|Office",
    ]


def test_anomaly_detection_flags_bot_and_shared_account(spark, medium_dir, tmp_path):
    feeds = read_valid_as_inserts(medium_dir)
    [(shared_account, _)] = Counter(
        order.fields[1] for order in feeds[ORDERS]
    ).most_common(1)
    # Simulate a bot that polls every 30 minutes for one day: low volume, but active every hour.
    bot_events = [
        f"poll{n},robot,view,{NOW + timedelta(minutes=30 * n)}" for n in range(48)
    ]
    feeds[USER_ACTIVITY] += parse_batch(NOW, ";".join(bot_events))

    accounts = unusual_activity_detection(
        spark, write_feeds(tmp_path, feeds)
    ).toPandas()
    flagged = accounts[accounts.is_unusual].set_index("customer_id")
    assert {shared_account, "robot"} <= set(flagged.index)
    assert flagged.main_signal["robot"] == "peak_daily_hours"
    assert not flagged.is_valid_customer["robot"]
    assert len(flagged) <= 0.01 * len(accounts)


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (churn_prediction, CUTOFF_DATE),
        (customer_spend_prediction, CUTOFF_DATE),
        (product_recommendations, CUTOFF_DATE),
        (category_demand_forecast, FORECAST_START),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, cutoff
):
    def is_before_cutoff(record):
        event_date = (
            record.get("order_date") or record.get("activity_time", datetime.min).date()
        )
        return event_date < cutoff

    pre_cutoff_dir = write_feeds(
        tmp_path, read_valid_as_inserts(small_dir, is_before_cutoff)
    )
    with_future, without_future = (
        to_multiset(
            query(spark, data_dir)
            .drop("churned", "actual_spend", "actual_units")
            .collect()
        )
        for data_dir in (small_dir, pre_cutoff_dir)
    )
    assert with_future and with_future == without_future
