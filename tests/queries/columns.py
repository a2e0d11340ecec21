"""Expected output schemas for queries that have no SQL definition to derive them from."""

COLUMNS = {
    "approx_daily_transactions": """
        date date, daily_revenue double, daily_quantity bigint, approx_transactions bigint""",
    "approx_forecast_error_bands": """
        days_ahead int, scored_rows bigint, error_p05 double, error_p50 double, error_p95 double""",
    "approx_growth_auc": "scored_rows bigint, growth_rows bigint, approx_auc double",
    "approx_period_transactions": """
        scope string, category string, month_start date, line_count bigint,
        approx_transactions bigint""",
    "baseline_comparison": """
        store_id bigint, test_rows bigint, model_rmse double, yesterday_rmse double,
        last_week_rmse double, week_mean_rmse double""",
    "csv_forecast_job": """
        date date, phase string, daily_revenue double, num_transactions bigint,
        prediction double, prob_growth double""",
    "forecast_from_saved_model": "date date, prediction double",
    "forecast_method_comparison": """
        days_ahead int, scored_rows bigint, one_day_rmse double, recursive_rmse double,
        calendar_rmse double""",
    "growth_holdout_scores": """
        date date, daily_revenue double, prev_revenue double, prediction double,
        prob_growth double""",
    "growth_model_weights": "term string, weight double",
    "inbox_column_roles": """
        file_path string, file_format string, date_column string, quantity_column string,
        price_column string, invoice_column string, status string""",
    "infer_csv_types": """
        file_path string, column_name string, inferred_type string, records bigint,
        null_values bigint""",
    "leak_free_growth_scores": """
        store_id bigint, date date, growth double, prediction double, prob_growth double""",
    "leak_free_revenue_scores": """
        store_id bigint, date date, daily_revenue double, prediction double""",
    "load_mixed_inbox": """
        file_path string, invoice_no string, ts timestamp, quantity bigint,
        unit_price decimal(18,4), line_total decimal(38,4)""",
    "model_refresh_job": """
        store_id bigint, test_rows bigint, old_rmse double, new_rmse double, promoted boolean,
        forecast_total double""",
    "per_store_growth_models": """
        store_id bigint, date date, growth double, prediction double, prob_growth double""",
    "per_store_revenue_models": """
        store_id bigint, train_rows bigint, test_rows bigint, intercept double,
        weights array<double>, rmse double, r2 double""",
    "point_in_time_replay": """
        store_id bigint, date date, daily_revenue double, prediction double,
        known_prediction double, known_week_revenue double, late_lines bigint""",
    "product_demand_forecast": "product_id bigint, date date, days_ahead int, prediction double",
    "read_csv_files": """
        file_path string, invoiceno string, invoicedate string, quantity string,
        unitprice string, store_id string, product_id string, description string""",
    "read_named_sheet": """
        file_path string, row_no int, invoiceno string, invoicedate string, quantity string,
        unitprice string, store_id string, product_id string, description string""",
    "recursive_forecast_job": """
        store_id bigint, min_date string, max_date string, train_rows bigint, test_rows bigint,
        rmse double, r2 double, auc double, accuracy double, forecast_total double""",
    "recursive_store_forecast": "store_id bigint, date date, days_ahead int, prediction double",
    "results_dashboard": "section string, date date, figure double",
    "revenue_anomalies": """
        store_id bigint, date date, daily_revenue double, num_transactions bigint,
        prediction double, score double""",
    "revenue_autocorrelation": """
        store_id bigint, lag_days int, day_pairs bigint, autocorrelation double,
        partial_autocorrelation double""",
    "revenue_holdout_scores": "date date, daily_revenue double, prediction double",
    "revenue_model_weights": "term string, weight double",
    "revenue_penalty_search": """
        penalty double, fit_rows bigint, validation_rows bigint, rmse double, is_best boolean""",
    "rolling_origin_backtest": """
        fold int, test_start date, train_rows bigint, test_rows bigint, rmse double, r2 double""",
    "sales_forecast_job": """
        min_date string, max_date string, train_rows bigint, test_rows bigint, rmse double,
        r2 double, auc double, accuracy double, forecast_total double""",
    "score_feed_with_saved_models": """
        store_id bigint, date date, daily_revenue double, prediction double, prob_growth double""",
    "store_forecast_job": """
        store_id bigint, min_date string, max_date string, train_rows bigint, test_rows bigint,
        rmse double, r2 double, auc double, accuracy double, forecast_total double""",
    "stream_inbox_ingest": """
        file_path string, file_format string, status string, kept_lines bigint,
        revenue decimal(38,4), first_date date, last_date date""",
    "stream_next_day_forecast": "store_id bigint, date date, prediction double",
    "territory_forecast_totals": """
        scope string, territory string, date date, store_count bigint, prediction double""",
    "wholesale_daily_series": """
        date date, daily_revenue double, daily_quantity bigint, num_transactions bigint""",
    "workbook_forecast_job": """
        date date, phase string, daily_revenue double, num_transactions bigint,
        prediction double, prob_growth double""",
    "workbooks_to_csv": """
        invoiceno string, invoicedate string, quantity string, unitprice string,
        store_id string, product_id string, description string""",
    "workbooks_to_parquet": """
        file_path string, row_no int, invoiceno string, invoicedate string, quantity string,
        unitprice string, store_id string, product_id string, description string""",
}
