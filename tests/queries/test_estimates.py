"""Test that approximate queries match the exact results within their stated error bounds."""

import math

import pytest

from tests.support.compare import collect_rows
from tillcast.plans import reports, series


@pytest.mark.parametrize(
    ("query", "exact_result"),
    [
        (series.approx_daily_transactions, "daily_series"),
        (series.approx_period_transactions, "monthly_transactions"),
    ],
)
def test_only_invoice_count_is_approximate(query, exact_result, result_of, expected):
    estimates = {row[:-1]: row[-1] for row in collect_rows(result_of(query))}
    exact_counts = {row[:-1]: row[-1] for row in collect_rows(expected(exact_result))}
    assert estimates.keys() == exact_counts.keys()

    def fraction_within_tolerance(rel_tol, abs_tol):
        is_close = [
            abs(estimates[key] - n) <= max(rel_tol * n, abs_tol)
            for key, n in exact_counts.items()
        ]
        return sum(is_close) / len(is_close)

    assert fraction_within_tolerance(0.05, 2) >= 0.99
    assert fraction_within_tolerance(0.15, 3) == 1
    assert all(
        (estimates[key] == 0) == (count == 0) for key, count in exact_counts.items()
    )


def test_approx_forecast_error_bands(result_of, expected):
    errors = {}
    for days_ahead, error in sorted(collect_rows(expected("past_forecast_errors"))):
        errors.setdefault(days_ahead, []).append(error)
    bands = collect_rows(result_of(reports.approx_forecast_error_bands))
    assert sorted(band[:2] for band in bands) == [
        (days, len(e)) for days, e in errors.items()
    ]

    for days_ahead, count, *estimates in bands:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil(1 + (quantile + 0.01) * count))
            assert (
                errors[days_ahead][min_rank - 1]
                <= estimate
                <= errors[days_ahead][max_rank - 1]
            )
