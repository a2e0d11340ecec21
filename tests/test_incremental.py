"""Tests for incrementally loaded tables, including failure recovery and idempotent retries."""

from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.inputs import (
    STORE_KEYS,
    STORE_SCHEMA,
    day,
    make_df,
    random_sales,
    make_sale,
    transactions,
)
from tests.support.stops import stopped
from tillcast.jobs.incremental import FeatureTable, ForecastTable, InvoiceLedger
from tillcast.operators.features import LookbackSpec, with_features
from tillcast.operators.future import update_series_tails, get_series_tails
from tillcast.operators.keyed import EMPTY_KEY_SCHEMA
from tillcast.operators.revisions import get_dates_to_recompute, with_recompute_ranges
from tillcast.operators.series import build_dense_series, exact_revenue
from tillcast.sources.loads import AppendTable, UpsertTable

# With about two lines per store and load, series begin, end and gain days in every possible way.
SPARSE_LOADS = [
    random_sales(days=40, stores=(None, *range(150)), lines=num_lines, seed=seed)
    for seed, num_lines in enumerate([300, 300, 0, 200])
]


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key int, value string")


def rebuild_features(spark, sales, keys):
    return with_features(build_dense_series(transactions(spark, sales), keys), keys)


def test_append_is_idempotent_and_ignores_uncommitted_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), make_key_value_df(spark).schema)
    table.append(0, make_key_value_df(spark, (1, "half written")))
    (tmp_path / "load_id=0" / "_SUCCESS").unlink()
    assert table.read().isEmpty()

    table.append(0, make_key_value_df(spark, (1, "first")))
    table.append(10, make_key_value_df(spark, (1, "second")))
    table.append(0, make_key_value_df(spark, (1, "repeated")))
    assert_rows_equal(table.read(), [(1, "first"), (1, "second")])
    with pytest.raises(ValueError, match="not newer"):
        table.append(9, make_key_value_df(spark))


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        make_key_value_df(spark).schema,
        ["key"],
        loads_per_snapshot=2,
    )
    expected = {}
    for load_id, load in enumerate(
        [{1: "a", None: "a"}, {1: "b"}, {None: None, 2: "c"}, {}, {}]
    ):
        table.upsert(load_id, make_key_value_df(spark, *load.items()))
        table.upsert(0, make_key_value_df(spark, (1, "repeated")))
        expected |= load
        assert_rows_equal(table.read(), expected.items())
    assert table.snapshots.loads() == [1, 3]


def test_ledger_counts_each_line_once_across_snapshots(spark, tmp_path):
    ledger = InvoiceLedger(spark, str(tmp_path), STORE_SCHEMA, loads_per_snapshot=2)
    for load_id in range(4):
        repeated_sales = [
            make_sale(1, "0.002", None, invoice) for invoice in ("A", None)
        ]
        ledger.add(
            load_id, transactions(spark, [*repeated_sales, make_sale(2 + load_id, 1)])
        )
    assert ledger.invoices.snapshots.loads() == [1, 3]
    for last_merged_id in range(3):
        new_day_rows = [
            (1, day(2 + load_id), 1, 1, 1) for load_id in range(last_merged_id + 1, 4)
        ]
        existing_day_row = (
            None,
            day(1),
            Decimal("0.004") * len(new_day_rows),
            2 * len(new_day_rows),
            0,
        )
        assert_rows_equal(
            ledger.additions_after(last_merged_id, up_to=3),
            [existing_day_row, *new_day_rows],
        )


def test_compacts_only_frequently_updated_month_partitions(spark, tmp_path):
    schema_ddl = "date date, total long"
    schema = make_df(spark, [], schema_ddl).schema
    table = UpsertTable(spark, str(tmp_path), schema, ["date"], {"total": "sum"}, 2)
    for load_id, days in enumerate([(1, 40, 70), (70,), (70,), (40, 70)]):
        table.upsert(load_id, make_df(spark, [(day(n), 1) for n in days], schema_ddl))
    assert sorted(table.snapshots.parts()) == [(1, 202403), (3, 202402), (3, 202403)]
    assert_rows_equal(table.read(), [(day(1), 1), (day(40), 2), (day(70), 4)])
    assert_rows_equal(
        table.read(as_of_load=2, months=[202402, 202403]), [(day(40), 1), (day(70), 3)]
    )


def test_merge_changes_only_rows_affected_by_late_arriving_data(spark, tmp_path):
    initial_sales = [
        make_sale(n, "1.004", store) for store in (None, 1, 2, 3) for n in (3, 14)
    ]
    late_sales = [
        make_sale(3, "0.004", None),
        make_sale(1, 1, 1),
        make_sale(16, 1, 2),
        make_sale(5, 1, 4),
    ]
    table = FeatureTable(spark, str(tmp_path), STORE_SCHEMA)
    table.merge(0, transactions(spark, initial_sales))
    table.merge(1, transactions(spark, late_sales))

    assert_rows_equal(
        table.read().drop("merge_action"),
        rebuild_features(spark, initial_sales + late_sales, STORE_KEYS),
    )
    changes = {
        (None, "updated"): range(3, 11),
        (1, "inserted"): (1, 2),
        (1, "updated"): range(3, 15),
        (2, "inserted"): (15, 16),
        (4, "inserted"): (5,),
    }
    expected = [(*change, day(n)) for change, days in changes.items() for n in days]
    changed_df = table.read().where("merge_action <> 'unchanged'")
    assert_rows_equal(changed_df.select("store_id", "merge_action", "date"), expected)
    assert table.table.changes.read_loads([1]).count() == len(expected)


def test_recompute_needs_only_stored_dates_in_affected_ranges(spark):
    changes = {None: (20, 33, 70), 1: (130,), 2: (-5,), 3: (3, 99)}
    rows = [
        (store, day(n), day(1), day(100))
        for store, days in changes.items()
        for n in days
    ]
    rows.append((4, day(5), None, None))
    changed_df = make_df(
        spark, rows, "store_id long, date date, min_date date, max_date date"
    )
    recompute_df = get_dates_to_recompute(
        with_recompute_ranges(changed_df, STORE_KEYS, 7, counts_days=True), STORE_KEYS
    )
    ranges = [
        (None, 13, 40),
        (None, 63, 77),
        (1, 94, 100),
        (2, 1, 100),
        (3, 1, 10),
        (3, 92, 100),
    ]
    expected = [
        (store, day(n)) for store, start, end in ranges for n in range(start, end + 1)
    ]
    assert_rows_equal(recompute_df.drop("since"), expected)


def test_small_load_with_late_line_reads_only_affected_partitions(spark, tmp_path):
    initial_sales = [
        make_sale(n, 2, store) for store in (None, 1) for n in range(1, 350, 3)
    ]
    late_sales = [
        make_sale(46, 7, 1),
        make_sale(352, 7, 1),
        make_sale(349, "0.001", None),
        make_sale(349, 0, None, "A", -1),
    ]
    table = FeatureTable(spark, str(tmp_path), STORE_SCHEMA)
    table.merge(0, transactions(spark, initial_sales))

    # Verify partition pruning by corrupting all months but February and December during the merge.
    files = set(tmp_path.glob("*/changes/*/year_month=*/*.parquet"))
    files -= set(tmp_path.glob("*/changes/*/year_month=2024[01]2/*.parquet"))
    backups = {file: file.read_bytes() for file in files}
    assert len(backups) == 2 * 10
    for file in backups:
        file.write_bytes(b"unreadable")
    table.merge(1, transactions(spark, late_sales))
    for file, body in backups.items():
        file.write_bytes(body)

    assert_rows_equal(
        table.read().drop("merge_action"),
        rebuild_features(spark, initial_sales + late_sales, STORE_KEYS),
    )
    assert (
        table.read().where("store_id IS NULL AND merge_action <> 'unchanged'").isEmpty()
    )


def test_incremental_merges_of_sparse_series_match_full_rebuild(spark, tmp_path):
    table, loaded_sales, before = (
        FeatureTable(spark, str(tmp_path), STORE_SCHEMA),
        [],
        {},
    )
    for load_id, load in enumerate(SPARSE_LOADS):
        table.merge(load_id, transactions(spark, load))
        loaded_sales += load
        after = {
            row[:2]: row
            for row in collect_rows(rebuild_features(spark, loaded_sales, STORE_KEYS))
        }
        expected = [
            (*row, {None: "inserted", row: "unchanged"}.get(before.get(key), "updated"))
            for key, row in after.items()
        ]
        assert_rows_equal(table.read(), expected)
        before = after


def test_updated_series_tails_match_full_rebuild(spark):
    lookback = LookbackSpec("exact_revenue", include_current=False)
    initial_sales, new_sales = SPARSE_LOADS[:2]
    initial_df, new_df, full_df = (
        exact_revenue(transactions(spark, sales), STORE_KEYS)
        for sales in (initial_sales, new_sales, initial_sales + new_sales)
    )
    updated_df = update_series_tails(
        get_series_tails(initial_df, STORE_KEYS, lookback), new_df, STORE_KEYS, lookback
    )
    assert_rows_equal(updated_df, get_series_tails(full_df, STORE_KEYS, lookback))


def test_interrupted_or_replayed_merge_counts_each_line_exactly_once(spark, tmp_path):
    sales = random_sales(lines=60)
    loads = [transactions(spark, sales[start::3]) for start in range(3)]
    table = FeatureTable(spark, str(tmp_path), EMPTY_KEY_SCHEMA)
    for load_id in (0, 1):
        with stopped("before", "features"):
            table.merge(load_id, loads[load_id])
    for load_id in (1, 2, 2, 0):
        table.merge(load_id, loads[load_id])
    assert_rows_equal(
        table.read().drop("merge_action"), rebuild_features(spark, sales, ())
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_keeps_latest_forecast_regardless_of_load_order(spark, tmp_path, order):
    old_ts, new_ts, newest_ts = (datetime(2024, 1, n) for n in (1, 2, 3))
    expected = [
        (1, day(5), 1.0, 1, new_ts),
        (1, day(6), 1.0, 2, old_ts),
        (1, day(7), -1.0, 1, old_ts),
    ]
    superseded = [
        (1, day(5), 9.0, 9, old_ts),
        (1, day(6), 9.0, 1, old_ts),
        (1, day(7), -2.0, 1, old_ts),
    ]
    invalid = [(1, day(5), value, 9, newest_ts) for value in (None, nan, inf)]
    invalid += [(None, day(5), 1.0, 9, newest_ts), (1, None, 1.0, 9, newest_ts)]
    loads = [expected * 2, superseded + invalid]
    schema = "store_id long, date date, prediction double, upload_id long, uploaded_at timestamp"

    table = ForecastTable(spark, str(tmp_path), STORE_SCHEMA)
    for load in [invalid, *(loads[index] for index in order)]:
        table.apply(make_df(spark, load, schema))
    assert_rows_equal(table.read(), expected)
