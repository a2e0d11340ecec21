"""Resolve a crawl's "304 Not Modified" revisit records to their original content.

A revisit has no payload and only indicates that previously fetched content is still current, so
an as-of join matches it to the latest prior full response for the same canonical URL. As in an
HTTP cache (RFC 9111), their validators must match, and the revisit's newer headers then replace
the stored ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    exists,
    expr,
    floor,
    get,
    isnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    unix_seconds,
    when,
)

from tillcast.llm.joins import bloom_prefilter, deduplicate_by_id, salted_join
from tillcast.llm.web import canonicalize_url
from tillcast.runtime import materialize_as_parquet

# Headers a revisit may update. Excludes those describing the connection or the stored payload.
REFRESHABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_SECONDS_PER_DAY = 86_400


def resolve_revisits(
    records: DataFrame, refreshable: Sequence[str] = REFRESHABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, from :func:`read_warc_records`.

    A full response has status 200, an ID and a payload, and is not truncated. ETags are compared
    if both records have one; a weak ETag in the revisit also matches a strong one. Otherwise
    Last-Modified is compared. Only the latest response is checked, with no fallback to older ones.

    The result has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, the
    ``response_id`` and ``response_at`` it was validated against, and the ``outcome``:
    "resolved", "validator_mismatch", "no_validator", "no_earlier_response" or "malformed" (no
    valid URL or timestamp). ``headers`` and ``payload`` are set only for resolved revisits.

    The response must be strictly earlier than the revisit. Timestamp ties are broken by the
    greatest ID, then URL, headers and payload. Duplicate revisits each produce a row. Null headers
    are treated as empty, empty payloads are valid, and large payloads are not truncated. Empty
    input returns no rows.
    """
    is_full_response = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
        " AND record_id IS NOT NULL AND payload IS NOT NULL"
    )
    is_revisit = expr(
        "record_type = 'revisit' AND (status = 304 OR endswith(profile, '/server-not-modified'))"
    )
    records = records.where(is_full_response | is_revisit).select(
        "record_id",
        "url",
        canonicalize_url("url").alias("canonical_url"),
        col("captured_at").cast("timestamp"),
        expr("record_type = 'response'").alias("is_response"),
        coalesce("headers", array()).alias("headers"),
        "payload",
    )
    revisit_headers = when(~col("is_response"), col("headers"))
    captures = materialize_as_parquet(
        records.drop("payload").withColumn("headers", revisit_headers), "captures"
    )
    join_keys = ["canonical_url", "captured_at"]
    revisits = captures.where("NOT is_response")
    revisits = salted_join(
        revisits, _find_latest_prior_response(captures), join_keys, "record_id", "left"
    )
    revisits = materialize_as_parquet(revisits, "revisits")

    # Prefilter so that payloads are shuffled only for responses that may match a revisit.
    responses = records.where("is_response").select(
        _response_key(), "headers", "payload"
    )
    candidates = bloom_prefilter(responses, revisits, "response")
    payloads = deduplicate_by_id(
        candidates, "response", captures.where("is_response").select(_response_key())
    )
    payloads = payloads.select(
        "response", col("headers").alias("stored_headers"), "payload"
    )

    is_resolved = col("outcome") == "resolved"
    return (
        salted_join(revisits, payloads, ["response"], "record_id", "left")
        .withColumn("outcome", _classify_outcome())
        .select(
            "record_id",
            "url",
            *join_keys,
            col("response.record_id").alias("response_id"),
            col("response.captured_at").alias("response_at"),
            "outcome",
            when(is_resolved, _merge_headers(refreshable)).alias("headers"),
            when(is_resolved, col("payload")).alias("payload"),
        )
    )


def _response_key() -> Column:
    return struct("captured_at", "record_id", "url").alias("response")


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Find the latest prior ``response`` for each revisit URL and timestamp (an as-of join).

    Captures with the same timestamp are aggregated first. Each URL's history is then partitioned
    by day, with the latest response from previous days carried forward, so that no single task
    holds all captures of a URL.
    """
    url_col = "canonical_url"
    day = floor(unix_seconds("captured_at") / _SECONDS_PER_DAY).alias("day")
    latest_response = F.max(when(col("is_response"), _response_key())).alias("newest")
    valid_captures = captures.dropna(subset=[url_col, "captured_at"]).select("*", day)

    def get_latest_preceding(order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily_latest = valid_captures.groupBy(url_col, "day").agg(latest_response)
    carried_forward = daily_latest.select(
        url_col, "day", get_latest_preceding("day", url_col).alias("carried")
    )
    return (
        valid_captures.groupBy(url_col, "day", "captured_at")
        .agg(latest_response, bool_and("is_response").alias("only_responses"))
        .withColumn("recent", get_latest_preceding("captured_at", url_col, "day"))
        .where("NOT only_responses")
        .join(carried_forward, [url_col, "day"])
        .select(url_col, "captured_at", coalesce("recent", "carried").alias("response"))
    )


def _get_header(headers_col: str, name: str) -> Column:
    """Return the value of the first header called ``name``, or null if it is missing or empty."""
    matches = F.filter(headers_col, lambda header: lower(header["name"]) == name)
    return nullif(trim(get(matches, 0)["value"]), lit(""))


def _classify_outcome() -> Column:
    etag = _get_header("headers", "etag")
    stored_etag = _get_header("stored_headers", "etag")
    validators_match = coalesce(
        (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag)),
        _get_header("headers", "last-modified")
        == _get_header("stored_headers", "last-modified"),
    )
    return (
        when(isnull("canonical_url") | isnull("captured_at"), "malformed")
        .when(isnull("response"), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(refreshable: Sequence[str]) -> Column:
    """Append the revisit's refreshable headers to the stored ones, dropping those they replace."""
    refreshable_names = [name.lower() for name in refreshable]
    updates = F.filter(
        "headers", lambda header: lower(header["name"]).isin(refreshable_names)
    )

    def should_retain(header: Column) -> Column:
        name = lower(header["name"])
        return ~exists(updates, lambda update: lower(update["name"]).eqNullSafe(name))

    return concat(F.filter("stored_headers", should_retain), updates)
