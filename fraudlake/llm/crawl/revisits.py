"""Resolve ``304 Not Modified`` revisit records to their original responses using HTTP caching rules (RFC 9111)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.values import is_true
from fraudlake.llm.corpus import deduplicate_by_key
from fraudlake.llm.crawl.records import HEADERS_TYPE, RECORD_COLUMNS
from fraudlake.llm.crawl.urls import canonicalize_url
from fraudlake.operators.ordered import OrderedGroups, max_before
from fraudlake.storage import materialize

# A 304 must not update headers that describe the stored payload, and its hop-by-hop headers must not be stored.
_PAYLOAD_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
)
_HOP_BY_HOP_HEADERS = (
    *("connection", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
        "proxy-connection",
    ),
)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """One row per server-not-modified revisit among WARC ``records``, with the page that it stands for.

    A revisit refers to the latest full response (status 200, not truncated) of its canonical ``url`` that is
    strictly earlier; of several at that time, to the one with the greatest id. Beside ``record_id``, ``url`` and
    ``warc_date`` come that response's ``response_id`` and ``response_date``, and the ``outcome``:

    - ``resolved``: the validators agree. Only then are there ``http_headers``, the stored ones as the revisit
      updates them, and the ``payload``.
    - ``validator_mismatch``: the server confirmed another version than the stored one.
    - ``unverifiable``: the two share no kind of validator, although one of them has one.
    - ``no_earlier_response``, which also covers a revisit without URL or date.

    Records without an id take no part, and those that repeat one count once. Null headers are none, a null payload
    is empty, other columns are ignored, and no rows give no rows. The as-of join sorts ids and dates only, and cuts
    a much-crawled URL into pieces. Payloads are shuffled once, by id.
    """
    records_df = deduplicate_by_key(
        records_df.select(*RECORD_COLUMNS), "record_id", greatest="warc_date"
    )
    records_df = records_df.withColumn(
        "http_headers", F.coalesce("http_headers", F.array().cast(HEADERS_TYPE))
    )
    is_complete = F.expr(
        "http_status = 200 AND truncated IS NULL AND target_uri IS NOT NULL AND warc_date IS NOT NULL"
    )
    is_response = is_true((F.col("warc_type") == "response") & is_complete)
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        "/revisit/server-not-modified"
    )

    timeline_df = records_df.filter(is_response | is_revisit).select(
        *(
            "record_id",
            canonicalize_url("target_uri").alias("url"),
            "warc_date",
            is_response.alias("is_response"),
        ),
        F.when(is_revisit, F.col("http_headers")).alias("fresh"),
    )
    responses_df = records_df.filter(is_response).selectExpr(
        "record_id response_id", "http_headers stored", "payload"
    )
    joined_df = _with_latest_response(materialize(timeline_df)).join(
        responses_df, "response_id", "left"
    )
    stored_headers = F.col("stored")
    revisit_headers = F.col("fresh")
    is_resolved = F.col("outcome") == "resolved"
    return joined_df.withColumn(
        "outcome", _revisit_outcome(stored_headers, revisit_headers)
    ).select(
        *("record_id", "url", "warc_date", "outcome", "response_id", "response_date"),
        F.when(is_resolved, merge_headers(stored_headers, revisit_headers)).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.coalesce("payload", F.lit(b""))).alias("payload"),
    )


def validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return whether a 304's validators match the stored response, or null if they share no validator type.

    ETag takes precedence over Last-Modified. A strong ETag must match exactly, while a weak one uses weak
    comparison. If neither side has any validator, the 304 is unambiguous and counts as a match.
    """
    stored_etag = _first_header_value(stored_headers, "etag")
    revisit_etag = _first_header_value(revisit_headers, "etag")
    stored_date = _first_header_value(stored_headers, "last-modified")
    revisit_date = _first_header_value(revisit_headers, "last-modified")
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == F.concat(F.lit("W/"), stored_etag)
    )
    has_no_validators = F.coalesce(
        stored_etag, revisit_etag, stored_date, revisit_date
    ).isNull()
    return F.coalesce(
        etags_match, revisit_date == stored_date, F.when(has_no_validators, True)
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert a 304's headers into the stored headers by name, skipping fields that a 304 must not update."""
    connection_options = F.split(
        F.lower(F.array_join(_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    excluded_names = F.concat(
        F.lit([*_PAYLOAD_HEADERS, *_HOP_BY_HOP_HEADERS]), connection_options
    )
    updated_names = F.array_except(
        F.array_compact(F.transform(revisit_headers, _header_name)), excluded_names
    )

    def merge(names: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda header: ~F.array_contains(names, _header_name(header)),
        )
        return F.concat(
            unchanged,
            F.filter(
                revisit_headers,
                lambda header: F.array_contains(names, _header_name(header)),
            ),
        )

    # Bind the names as a lambda argument so they are evaluated once per row instead of once per header.
    return F.transform(F.array(updated_names), merge)[0]


def _with_latest_response(timeline_df: DataFrame) -> DataFrame:
    response = F.struct(
        F.col("warc_date").alias("response_date"),
        F.col("record_id").alias("response_id"),
    )
    url_groups = OrderedGroups.of(
        timeline_df, ["url"], ["warc_date", "is_response", "record_id"]
    )
    scanned_df = url_groups.scan(
        latest=max_before(F.when(F.col("is_response"), response))
    ).rows
    return scanned_df.filter("NOT is_response").select(
        "record_id", "url", "warc_date", "fresh", "latest.*"
    )


def _revisit_outcome(stored_headers: Column, revisit_headers: Column) -> Column:
    outcome_map = F.create_map(
        *map(F.lit, (True, "resolved", False, "validator_mismatch"))
    )
    outcome = F.coalesce(
        outcome_map[validators_match(stored_headers, revisit_headers)],
        F.lit("unverifiable"),
    )
    return F.when(stored_headers.isNull(), "no_earlier_response").otherwise(outcome)


def _header_name(header: Column) -> Column:
    return F.lower(header["name"])


def _header_values(headers: Column, name: str) -> Column:
    return F.transform(
        F.filter(headers, lambda header: _header_name(header) == name),
        lambda header: F.trim(header["value"]),
    )


def _first_header_value(headers: Column, name: str) -> Column:
    return F.get(_header_values(headers, name), 0)
