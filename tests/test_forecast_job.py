"""Tests for the forecast job, the downstream jobs that reuse its output, and their CLI."""

import csv
import json
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import (
    SALES_HEADER,
    STORE_KEYS,
    STORE_SCHEMA,
    to_csv_text,
    day,
    to_parquet_bytes,
    random_sales,
    make_sale,
    transactions,
    make_workbook,
)
from tests.support.stops import stopped
from tillcast.cli import main
from tillcast.jobs.dashboard import build_dashboard, build_timeline
from tillcast.jobs.forecast import export_daily_sales, run_forecast_job
from tillcast.jobs.intake import Intake, read_transactions
from tillcast.jobs.refresh import refresh_revenue_model
from tillcast.jobs.saved_models import forecast_again, score_with_saved_models
from tillcast.models.versions import ModelRegistry
from tillcast.operators.cleaning import TRANSACTION_COLUMNS

TABLES = (
    "daily_sales",
    "lr_test_predictions",
    "logr_test_predictions",
    "future_lr_predictions",
)
SALES = random_sales(stores=(None, *range(1, 12)))


def save(path, rows, header=SALES_HEADER):
    """Write rows as CSV or Excel based on the file extension, defaulting to Parquet."""
    bodies = {
        ".csv": to_csv_text([header, *rows]).encode(),
        ".xlsx": make_workbook({"Lines": [header, *rows]}),
    }
    columns = {name: [row[i] for row in rows] for i, name in enumerate(header)}
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bodies.get(path.suffix.lower()) or to_parquet_bytes(**columns))
    return str(path)


def read_csv_records(folder):
    """Read a folder's CSV files in filename order without Spark, as an external consumer would."""
    texts = [file.read_text() for file in sorted(Path(folder).glob("*.csv"))]
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


def is_ordered(folder):
    sort_keys = [
        (int(record["store_id"] or 0), record["date"])
        for record in read_csv_records(folder)
    ]
    return len(sort_keys) > 0 and sort_keys == sorted(set(sort_keys))


@pytest.fixture(scope="module")
def recursive_run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("recursive")
    source = save(folder / "in.parquet", SALES)
    output_dir = str(folder / "out")
    main(["forecast", source, output_dir, "9", "--key", "store_id", "--recursive"])
    return output_dir


def test_run_overwrites_all_outputs_of_interrupted_run(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "out"
    for name in (
        *TABLES,
        "models/metadata.json",
        "models/lr_model",
        "models/logr_model",
    ):
        save(output_dir / name / "part-stale.csv", [make_sale(99, 1)])
    source = save(tmp_path / "sales", SALES, [name.lower() for name in SALES_HEADER])
    metrics_df = run_forecast_job(spark, source, str(output_dir), 5, ["STORE_ID"])

    assert not list(output_dir.rglob("part-stale.csv"))
    assert len(list(output_dir.glob("daily_sales/*.csv"))) > 1
    assert all(is_ordered(output_dir / name) for name in TABLES)
    assert [
        ",".join(read_csv_records(output_dir / name)[0]) for name in TABLES[1:]
    ] == [
        "store_id,date,daily_revenue,prediction",
        "store_id,date,daily_revenue,prev_revenue,prediction,probability",
        "store_id,date,prediction",
    ]
    assert len(read_csv_records(output_dir / "future_lr_predictions")) == 12 * 5
    for record in read_csv_records(output_dir / "logr_test_predictions"):
        prob_no_growth, prob_growth = json.loads(record["probability"])
        assert (prob_no_growth + prob_growth, float(record["prediction"])) == (
            pytest.approx(1),
            prob_growth > 0.5,
        )
    metadata_df = spark.read.json(str(output_dir / "models/metadata.json"))
    assert_rows_equal(
        metadata_df, metrics_df.select("max_date", "min_date", "store_id")
    )


@pytest.mark.parametrize(
    "sales", [[make_sale(1, 5)], [make_sale(1, -5)]], ids=["one day", "no days"]
)
def test_insufficient_history_completes_with_empty_outputs(spark, tmp_path, sales):
    output_dir = str(tmp_path / "out")
    assert run_forecast_job(
        spark, save(tmp_path / "in.csv", sales), output_dir
    ).isEmpty()
    assert build_timeline(spark, output_dir).isEmpty()
    assert forecast_again(spark, output_dir).isEmpty()


@pytest.mark.parametrize(
    ("renamed", "settings", "complaint"),
    [
        ("InvoiceDate", {}, "No date"),
        ("Quantity", {}, "No quantity"),
        ("UnitPrice", {}, "No price"),
        ("InvoiceNo", {}, "No invoice"),
        ("Store_ID", {"keys": STORE_KEYS}, "No column 'store_id'"),
        (None, {"horizon": 0}, "horizon"),
    ],
)
def test_invalid_request_fails_before_any_write(
    spark, tmp_path, renamed, settings, complaint
):
    source = save(
        tmp_path / "in", SALES, ["x" if n == renamed else n for n in SALES_HEADER]
    )
    with pytest.raises(ValueError, match=complaint):
        run_forecast_job(spark, source, str(tmp_path / "out"), **settings)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", ["a.CSV", "a.xlsx", "a.dat"])
def test_all_file_formats_yield_same_transactions(spark, tmp_path, name):
    sales = [line for line in SALES if line[0] != ""]
    save(tmp_path / "in" / name, sales[:99])
    save(
        tmp_path / "in" / f"b{name}",
        [line[::-1] for line in sales[99:]],
        SALES_HEADER[::-1],
    )
    lines_df = read_transactions(
        spark, str(tmp_path / "in"), str(tmp_path / "staging"), keys=STORE_KEYS
    )
    assert_rows_equal(
        lines_df.select(*TRANSACTION_COLUMNS, *STORE_KEYS), transactions(spark, sales)
    )


def test_rejects_folder_with_mixed_formats(spark, tmp_path):
    for name in ("a.csv", "deeper/b.xlsx"):
        save(tmp_path / "in" / name, SALES[:3])
    with pytest.raises(ValueError, match="mixes the formats .'csv', 'excel'"):
        read_transactions(spark, str(tmp_path / "in"), str(tmp_path / "staging"))


def test_reports_undecodable_csv_file(spark, tmp_path, caplog):
    save(tmp_path / "in" / "good.csv", SALES[:3])
    # This file is deliberately encoded as Latin-1.
    (tmp_path / "in" / "old.csv").write_bytes(
        to_csv_text([SALES_HEADER, ["é"]]).encode("latin-1")
    )
    assert (
        read_transactions(
            spark, str(tmp_path / "in"), str(tmp_path / "staging")
        ).count()
        == 3
    )
    (unreadable_path,) = collect_column(
        spark.read.parquet(str(tmp_path / "staging/unreadable"))
    )
    assert unreadable_path.endswith("old.csv") and "could not be read" in caplog.text


@pytest.mark.parametrize("name", ["in.csv", "in.xlsx"])
def test_text_files_fall_back_on_inferred_types(spark, tmp_path, name):
    header = ["date", "note", "pieces", "each", "invoiceno"]
    source = save(tmp_path / name, [("01/05/2024 10:00", "x", 3, 1.5, "007")], header)
    lines_df = read_transactions(spark, source, str(tmp_path / "staging"), Intake())
    assert collect_rows(lines_df.select("invoice_no", "quantity", "line_total")) == [
        ("007", 3, 4.5)
    ]


def test_daily_export_rerun_leaves_no_stale_rows(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_daily_sales(
        transactions(spark, [*SALES, make_sale(99, 1)]), str(tmp_path), STORE_KEYS
    )
    daily_df = export_daily_sales(
        transactions(spark, SALES), str(tmp_path), STORE_KEYS, single_file=True
    )
    assert len(list(tmp_path.glob("daily_sales/*.csv"))) == 1
    assert is_ordered(tmp_path / "daily_sales")
    assert max(collect_column(daily_df, "date")) == day(30)


def test_saved_models_reproduce_holdout_predictions(spark, recursive_run):
    columns = ["store_id", "date", "daily_revenue", "prediction", "prob_growth"]
    holdout_df = build_timeline(spark, recursive_run, STORE_SCHEMA).where(
        "phase = 'test'"
    )
    later_lines = [line for line in SALES if line[1] > str(day(5))]
    lines_df = transactions(spark, [*later_lines, make_sale(3, 1, store=99)])
    scored = {
        row[:2]: row
        for row in collect_rows(
            score_with_saved_models(lines_df, recursive_run, STORE_KEYS)
        )
    }
    holdout_rows = collect_rows(holdout_df.select(*columns))
    assert_rows_equal([scored[row[:2]] for row in holdout_rows], holdout_rows)
    assert None not in scored[99, day(3)]


def test_reforecast_matches_first_days_of_original_forecast(spark, recursive_run):
    folder = Path(recursive_run, "future_lr_predictions")
    expected = [
        record for i, record in enumerate(read_csv_records(folder)) if i % 9 < 2
    ]
    main(["reforecast", recursive_run, "2", "--keys", "Store_ID bigint"])
    assert read_csv_records(folder) == expected


@pytest.mark.parametrize("job", [forecast_again, build_dashboard])
def test_downstream_job_rejects_mismatched_keys(spark, recursive_run, job):
    with pytest.raises(ValueError, match="have the keys .'store_id'"):
        job(spark, recursive_run)


def test_upload_overrides_stored_table(spark, recursive_run, tmp_path):
    rows = [("NaN", day(15), 1), (7.5, day(16), 1), (1, day(99), 1), (1, day(15), None)]
    upload_path = save(
        tmp_path / "upload.csv", rows, ["Prediction", "date", "store_id"]
    )
    options = [
        "--upload",
        "lr_test_predictions",
        upload_path,
        "--keys",
        "store_id bigint",
    ]
    main(["dashboard", recursive_run, str(tmp_path / "points"), *options])
    points_df = spark.read.parquet(str(tmp_path / "points"))
    predicted_df = points_df.where("section = 'predicted'").select("date", "figure")
    assert_rows_equal(predicted_df, [(day(15), None), (day(16), 7.5)])
    assert len(set(collect_column(points_df, "section"))) == 6


def test_each_uploaded_file_is_parsed_with_its_own_header(spark, tmp_path):
    save(
        tmp_path / "up/a.csv", [(1.5, day(1), 2)], ["daily_revenue", "date", "store_id"]
    )
    save(
        tmp_path / "up/b.csv",
        [("x", 10, day(2), 3)],
        ["by", "store_id", "date", "daily_revenue"],
    )
    uploads = {"daily_sales": str(tmp_path / "up")}
    points_df = build_dashboard(spark, str(tmp_path), uploads, STORE_SCHEMA)
    assert_rows_equal(
        points_df.drop("section", "upload_id"), [(2, day(1), 1.5), (10, day(2), 3.0)]
    )
    save(tmp_path / "up/c.csv", [(day(3), 1)], ["date", "daily_revenue"])
    with pytest.raises(ValueError, match="c.csv lacks the columns .'store_id'"):
        build_dashboard(spark, str(tmp_path), uploads, STORE_SCHEMA)


def test_refresh_promotes_only_better_model_and_keeps_current_on_failure(
    spark, tmp_path
):
    folder = str(tmp_path / "models")
    lines_df = transactions(spark, SALES)
    registry = ModelRegistry(spark, folder)
    outdated_source = save(
        tmp_path / "old.parquet", [make_sale(n, 1000 * n) for n in range(1, 20)]
    )
    main(["refresh", outdated_source, folder, "3", "--key", "store_id"])
    initial_weights = registry.current().weights
    with stopped("before", "decisions"):
        refresh_revenue_model(lines_df, folder, STORE_KEYS)
    assert registry.current().weights == initial_weights

    for is_better in (True, False):
        stores_df = refresh_revenue_model(lines_df, folder, STORE_KEYS)
        assert set(collect_column(stores_df, "promoted")) == {is_better}
    assert registry.current_path().endswith("/1")
    assert spark.read.parquet(f"{folder}/forecast").count() == 12 * 30


def test_missing_table_omits_only_dependent_sections(spark, tmp_path, caplog):
    assert build_dashboard(spark, str(tmp_path)).isEmpty()
    assert "no daily_sales table" in caplog.text
    for name in ("lr_test_predictions", "future_lr_predictions"):
        save(
            tmp_path / name / "a.csv",
            [(day(n), n) for n in range(40)],
            ["date", "prediction"],
        )
    sections_df = build_dashboard(spark, str(tmp_path)).groupBy("section").max("figure")
    assert_rows_equal(sections_df, [("forecast", 39.0), ("forecast_preview", 29.0)])
    with pytest.raises(ValueError, match="Uploads must be among"):
        build_dashboard(spark, str(tmp_path), {"weather": "weather.csv"})
    with pytest.raises(ValueError, match="lacks the columns .'daily_revenue'"):
        build_dashboard(spark, str(tmp_path), {"daily_sales": str(tmp_path / name)})


def test_cli_chains_convert_merge_and_score(spark, recursive_run, tmp_path):
    header = ["Order ID", "Order Date", "Quantity", "Sales", "Store_ID"]
    sheets = {"Notes": [["none"]], "Orders": [header, ["A", "5.1.2024", 2, 3.5, 1]]}
    (tmp_path / "book.xlsx").write_bytes(make_workbook(sheets))
    lines_path, table_path, scores_path = (
        str(tmp_path / name) for name in ("lines", "table", "scores")
    )
    role_options = ["--invoice", "Order ID", "--date", "Order Date", "--price", "Sales"]
    options = [*role_options, "--date-format", "d.M.yyyy", "--key", "store_id"]

    main(["convert", str(tmp_path / "book.xlsx"), str(tmp_path), "--sheet", "Orders"])
    main(["merge", lines_path, table_path, "0", *options])
    main(["score", lines_path, recursive_run, scores_path, *options])
    for path in (f"{table_path}/features/changes", scores_path):
        stored_df = spark.read.parquet(path).select("store_id", "date", "daily_revenue")
        assert collect_rows(stored_df) == [(1, day(5), 7.0)]


def test_cli_reports_invalid_request_in_one_line(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["forecast", str(tmp_path), str(tmp_path), "0"])
    assert (
        capsys.readouterr().err
        == "tillcast: The horizon must be at least one day, not 0.\n"
    )
