"""Pure-Python reference implementation of the cleaning rules and daily aggregation."""

import re
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

_DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)
_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
_TIMESTAMP_FORMATS = {
    "99/99/9999 99:99:99": "%m/%d/%Y %H:%M:%S",
    "99/99/9999 99:99": "%m/%d/%Y %H:%M",
    "9999-99-99 99:99:99": "%Y-%m-%d %H:%M:%S",
    "9999-99-99T99:99:99": "%Y-%m-%dT%H:%M:%S",
}


def is_number(text):
    return bool(_NUMBER_PATTERN.fullmatch(text))


def timestamp(value):
    if value is None or isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    try:
        return datetime.strptime(
            value, _TIMESTAMP_FORMATS[re.sub("[0-9]", "9", value).upper()]
        )
    except (KeyError, ValueError):
        return None


def quantity(value):
    units = (
        int(value)
        if isinstance(value, float) and _parse_decimal(value)
        else int(_parse_decimal(value))
    )
    return units if -(2**63) <= units < 2**63 else 0


def price(value):
    rounded = _DECIMAL_CONTEXT.quantize(_parse_decimal(value), Decimal("0.0001"))
    return rounded if 0 < abs(rounded) < 10**14 else Decimal("0.0000")


def transactions(raw_rows):
    """Parse (invoice, date, quantity, price) rows, drop invalid ones and append the line total."""
    parsed_rows = [
        (invoice, timestamp(ts), quantity(units), price(unit_price))
        for invoice, ts, units, unit_price in raw_rows
    ]
    return [
        (
            None if invoice is None else str(invoice),
            ts,
            units,
            unit_price,
            _DECIMAL_CONTEXT.fma(unit_price, units, 0),
        )
        for invoice, ts, units, unit_price in parsed_rows
        if ts and units and unit_price >= 0
    ]


def daily_features(lines):
    """Aggregate transactions into a gap-filled daily series of feature dicts, in date order."""
    lines_by_date = defaultdict(list)
    daily_rows = []
    revenue = []
    for line in lines:
        lines_by_date[line[1].date()].append(line)
    start_date = min(lines_by_date)
    end_date = max(lines_by_date)
    for index in range((end_date - start_date).days + 1):
        sale_date = start_date + timedelta(index)
        total = sum(line[4] for line in lines_by_date[sale_date])
        revenue.append(float(_DECIMAL_CONTEXT.quantize(total, Decimal("0.01"))))
        daily_rows.append(
            {
                "date": sale_date,
                "daily_revenue": revenue[-1],
                "daily_quantity": sum(line[2] for line in lines_by_date[sale_date]),
                "num_transactions": len({line[0] for line in lines_by_date[sale_date]}),
                "day_index": float(index),
                "month": sale_date.month,
                "day_of_week": sale_date.isoweekday(),
                **{
                    f"lag_{n}": revenue[index - n] if n <= index else 0.0
                    for n in (1, 2, 3, 7)
                },
                **{
                    f"rolling_avg_{n}": sum(revenue[-n:]) / len(revenue[-n:])
                    for n in (3, 7)
                },
            }
        )
    return daily_rows


def _parse_decimal(value):
    number = Decimal(str(value)) if is_number(str(value)) else Decimal(0)
    return number if -30 < number.adjusted() < 30 else Decimal(0)
