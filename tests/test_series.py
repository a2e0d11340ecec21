"""Tests for daily series, feature engineering and trend analysis."""

from datetime import datetime

import pytest

from tests.support import plain_lines
from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import (
    STORE_KEYS,
    day,
    make_df,
    random_sales,
    make_sale,
    transactions,
)
from tillcast.operators import sketches, trends
from tillcast.operators.diagnostics import (
    compute_feature_drift,
    with_standardized_features,
)
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    LookbackSpec,
    build_training_table,
    with_features,
    with_train_test_split,
    with_split_sizes,
)
from tillcast.operators.future import build_future_features
from tillcast.operators.moments import compute_correlations
from tillcast.operators.series import (
    build_combined_series,
    build_dense_series,
    find_gaps,
    order_totals,
    build_series_from_orders,
    transaction_date_bounds,
)


def make_revenue_series(spark, revenues):
    rows = [
        (day(day_number), float(revenue))
        for day_number, revenue in enumerate(revenues, 1)
    ]
    return make_df(spark, rows, "date date, daily_revenue double")


def test_dense_series_aggregates_by_day_and_fills_gaps(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    invoices = ["A", "A", "a", "A ", "", None, None]
    sales = [make_sale(1, "0.005", invoice=invoice) for invoice in invoices]
    sales += [
        make_sale(4, "1.005", quantity=-1),
        make_sale(5, 3),
        make_sale(5, 3, quantity=-1),
        make_sale(9, -1),
    ]
    assert sorted(collect_rows(build_dense_series(transactions(spark, sales)))) == [
        (day(1), 0.04, 7, 5),
        (day(2), 0.0, 0, 0),
        (day(3), 0.0, 0, 0),
        (day(4), -1.01, -1, 1),
        (day(5), 0.0, 0, 1),
    ]


def test_features_are_computed_independently_per_key(spark):
    sales = [*random_sales(lines=90), make_sale(40, 1, store=3)]
    expected = []
    for store in {line[4] for line in sales}:
        store_lines = plain_lines.transactions(
            line[:4] for line in sales if line[4] == store
        )
        expected += [
            (store, *row.values()) for row in plain_lines.daily_features(store_lines)
        ]
    series_df = build_dense_series(
        transactions(spark, sales).repartition(5), STORE_KEYS
    )
    assert_rows_equal(with_features(series_df, STORE_KEYS), expected)


@pytest.mark.parametrize("keys", [(), STORE_KEYS])
def test_output_is_empty_without_valid_lines(spark, keys):
    lines_df = transactions(spark, [make_sale(1, -1)])
    assert build_training_table(build_dense_series(lines_df, keys), keys).isEmpty()
    assert build_future_features(
        transaction_date_bounds(lines_df, keys), keys
    ).isEmpty()


def test_growth_label_and_train_test_split(spark):
    training_df = build_training_table(
        make_revenue_series(spark, [25, 10, 40, 40, -15, 0])
    ).orderBy("date")
    assert collect_rows(
        training_df.select("prev_revenue", "growth", "rownum", "is_train")
    ) == [
        (0, 0, 1, True),
        (25, 0, 2, True),
        (10, 1, 3, True),
        (40, 0, 4, True),
        (40, 0, 5, False),
        (-15, 1, 6, False),
    ]


def test_split_sizes_round_down(spark):
    expected_sizes = {1: 0, 2: 1, 5: 4, 35: 28, 731: 584}
    lines_df = transactions(
        spark,
        [
            make_sale(n, 1, num_days)
            for num_days in expected_sizes
            for n in (1, num_days)
        ],
    )
    sizes_df = with_split_sizes(transaction_date_bounds(lines_df, STORE_KEYS))
    assert (
        dict(collect_rows(sizes_df.select("series_days", "train_rows")))
        == expected_sizes
    )


def test_exclusive_lookback_uses_only_prior_days(spark):
    lookback = LookbackSpec(lags=(2,), spans=(3,), include_current=False)
    features_df = with_features(
        make_revenue_series(spark, [3, 6, 9, 12, 1e9]), history=lookback
    )
    expected = [(0, 0), (0, 3), (3, 4.5), (6, 6), (9, 9)]
    assert (
        collect_rows(features_df.orderBy("date").select(*lookback.features)) == expected
    )


@pytest.mark.parametrize("history", [LookbackSpec(), EXCLUSIVE_LOOKBACK])
def test_rolling_means_of_constant_series_are_exact(spark, history):
    features_df = with_features(
        make_revenue_series(spark, [0.1] * 9), history=history
    ).where("day_index > 0")
    assert set(collect_rows(features_df.select(*history.mean_features))) == {(0.1, 0.1)}


def test_future_features_start_after_last_date_of_each_series(spark):
    bounds_df = transaction_date_bounds(
        transactions(spark, [make_sale(1, 1), make_sale(30, 1), make_sale(6, 1, None)]),
        STORE_KEYS,
    )
    calendar = [(1, day(31), 30.0, 1, 3), (1, day(32), 31.0, 2, 4)]
    calendar += [(None, day(7), 1.0, 1, 7), (None, day(8), 2.0, 1, 1)]
    assert_rows_equal(
        build_future_features(bounds_df, STORE_KEYS, 2),
        [(*row, *[0.0] * 7) for row in calendar],
    )


def test_invalid_parameters_raise_value_error(spark):
    series_df = make_revenue_series(spark, [1])
    with pytest.raises(ValueError, match="at least one day"):
        LookbackSpec(lags=(0, 1))
    with pytest.raises(ValueError, match="training share"):
        with_train_test_split(series_df, train_percent=100)
    with pytest.raises(ValueError, match="horizon"):
        build_future_features(series_df, horizon=0)


def test_combined_series_counts_distinct_invoices_per_feed(spark):
    shared_sales = [make_sale(1, "0.002"), make_sale(1, "0.001", invoice=None)]
    feeds = {
        "web": transactions(spark, shared_sales),
        "till": transactions(spark, [*shared_sales, make_sale(3, 1)]),
    }
    expected = [(day(1), 0.01, 4, 4, 2), (day(2), 0.0, 0, 0, 0), (day(3), 1.0, 1, 1, 1)]
    assert_rows_equal(build_combined_series(feeds), expected)


def test_order_without_valid_items_is_not_counted_as_invoice(spark):
    items = [
        (1, 2.9, 1.5),
        (1, 2.9, 1.5),
        (2, 0.5, 1.0),
        (2, 1.0, -1.0),
        (3, -1.0, float("nan")),
    ]
    totals_df = order_totals(
        make_df(spark, items, "id int, n double, each double"), "id", "n", "each"
    )
    dates_df = make_df(
        spark, [(n, datetime(2024, 1, 1)) for n in (1, 2, 3)], "id int, ts timestamp"
    )
    assert collect_rows(build_series_from_orders(totals_df.join(dates_df, "id"))) == [
        (day(1), 6.0, 3, 2)
    ]


def test_day_with_zero_net_revenue_is_not_a_gap(spark):
    sales = [
        make_sale(1, 5, None),
        make_sale(3, 0, None),
        make_sale(4, 5, None),
        make_sale(8, 5, None),
        make_sale(2, 5),
    ]
    expected = [(None, day(2), day(2), 1), (None, day(5), day(7), 3)]
    assert_rows_equal(find_gaps(transactions(spark, sales), STORE_KEYS), expected)


def test_seasonal_index_is_null_when_revenue_sums_to_zero(spark):
    seasonality_df = trends.seasonality(make_revenue_series(spark, [0.1, 0.2, -0.3]))
    assert collect_column(seasonality_df, "seasonal_index") == [None] * 4


def test_monthly_growth_compares_exact_totals(spark):
    monthly_df = trends.monthly_growth(
        make_revenue_series(spark, [0.3, *[0] * 30, 0.1, 0.2, *[0] * 333, 5])
    )
    first, second, *_, last = sorted(collect_rows(monthly_df))
    assert first == (day(1), 31, 0.3, None, None, 0)
    assert second == (day(32), 29, 0.3, 0.3, None, 0)
    assert last == (day(367), 1, 5, 0, 0.3, 1)


def test_biggest_movers_break_ties_by_item_with_nulls_last(spark):
    earlier_sales = [make_sale(1, 5, None), make_sale(1, 5, 9), make_sale(1, 7, 1)]
    later_sales = [
        make_sale(2, 7, 1),
        make_sale(2, 5, 2),
        make_sale(2, 1, 3),
        make_sale(4, 0, 1),
    ]
    movers_df = trends.biggest_movers(
        transactions(spark, earlier_sales + later_sales), "store_id", 3
    )
    assert sorted(collect_rows(movers_df.drop("revenue", "prev_revenue"))) == [
        (day(2), 1, 2, 5),
        (day(2), 2, 9, -5),
        (day(2), 3, None, -5),
        (day(3), 1, 1, -7),
        (day(3), 2, 2, -5),
        (day(3), 3, 3, -1),
    ]


def test_sketches_count_null_and_empty_invoices_and_ignore_duplicates(spark):
    sales = [
        make_sale(1, 1, store, invoice)
        for store in (1, None)
        for invoice in ("", None, "A")
    ]
    lines_df = transactions(spark, [*sales, make_sale(3, 1)] * 3)
    assert sorted(
        collect_column(sketches.build_approx_series(lines_df), "approx_transactions")
    ) == [0, 1, 3]
    monthly_df = sketches.rollup_sketches(
        sketches.build_daily_sketches(lines_df, STORE_KEYS), "store_id"
    )
    expected = [("store_id", 1, 12, 3), ("store_id", None, 9, 3), ("all", None, 21, 3)]
    assert_rows_equal(monthly_df.drop("month_start"), expected)


def test_sketch_error_is_within_five_percent_at_high_cardinality(spark):
    lines_df = spark.range(1, 2**19).selectExpr(
        "string(id) AS invoice_no",
        "timestamp_seconds(floor(log2(id + 0.5)) * 86400) AS ts",
        "1 AS quantity",
        "1.0 AS line_total",
    )
    daily_counts = collect_column(
        sketches.build_approx_series(lines_df).orderBy("date"), "approx_transactions"
    )
    assert daily_counts == pytest.approx([2**power for power in range(19)], rel=0.05)
    monthly_df = sketches.rollup_sketches(
        sketches.build_daily_sketches(lines_df, ["quantity"]), "quantity"
    )
    assert collect_column(monthly_df, "approx_transactions") == pytest.approx(
        [2**19] * 2, rel=0.05
    )


def test_constant_columns_have_zero_z_score_and_null_drift_and_correlation(spark):
    rows = [
        (True, 0.1, 1.0, 6.0),
        (True, 0.1, 2.0, 4.0),
        (True, 0.1, 3.0, 2.0),
        (False, 9, 5, 0),
    ]
    df = make_df(spark, rows, "is_train boolean, flat double, up double, down double")
    z_scores = collect_column(
        with_standardized_features(df, ["flat", "up"]), "features"
    )
    assert z_scores == [[0, -1], [0, 0], [0, 1], [0, 3]]
    expected = [("flat", 0.1, 0.0, 9.0, None), ("up", 2.0, 1.0, 5.0, 3.0)]
    assert_rows_equal(compute_feature_drift(df, ["flat", "up"]), expected)
    expected = [("down", "flat", None), ("down", "up", -1.0), ("flat", "up", None)]
    assert_rows_equal(
        compute_correlations(df.where("is_train"), ["flat", "up", "down"]), expected
    )
    assert_rows_equal(
        compute_correlations(df.limit(0), ["up", "down"]), [("down", "up", None)]
    )


def test_quantity_sum_tolerates_intermediate_bigint_overflow(spark):
    sales = [
        make_sale(1, 0, quantity=quantity) for quantity in (2**63 - 1, 5, 1 - 2**63)
    ]
    assert_rows_equal(
        build_dense_series(transactions(spark, sales).coalesce(1)),
        [(day(1), 0.0, 5, 1)],
    )
