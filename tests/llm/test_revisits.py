"""Tests for reading WARC files and resolving revisit records. All crawl data is synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fraudlake.llm.crawl.records import RECORD_SCHEMA, read_warc
from fraudlake.llm.crawl.revisits import resolve_revisits
from fraudlake.llm.crawl.urls import canonicalize_url
from tests.support import as_dict, table

PAGE = "https://example.org/a"
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_response(record_id, day, headers=(("ETag", '"1"'),), **overrides):
    return {
        "record_id": record_id,
        "warc_type": "response",
        "target_uri": PAGE,
        "warc_date": datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=day),
        "http_status": 200,
        "http_headers": headers,
        "payload": f"body of {record_id}".encode(),
        **overrides,
    }


def make_revisit(record_id, day, *headers, **overrides):
    revisit_defaults = {
        "warc_type": "revisit",
        "profile": NOT_MODIFIED,
        "http_status": 304,
        "payload": None,
    }
    return make_response(record_id, day, *headers, **{**revisit_defaults, **overrides})


def resolve_records(spark, records, *columns):
    return as_dict(
        resolve_revisits(table(spark, RECORD_SCHEMA, records)), "record_id", *columns
    )


@pytest.mark.usefixtures("either_plan")
def test_revisit_resolves_to_latest_strictly_earlier_complete_response(spark):
    rng = random.Random(0)
    urls = [PAGE] * 9 + [f"{PAGE}/{n}" for n in range(18)]
    defects = [
        {},
        {},
        {"http_status": 404},
        {"truncated": "length"},
        {"warc_type": "resource"},
    ]
    responses = [
        (f"f{n}", rng.randrange(30), rng.choice(urls), rng.choice(defects))
        for n in range(150)
    ]
    revisits = [(f"v{n}", rng.randrange(30), rng.choice(urls)) for n in range(150)]
    records = [
        make_response(record_id, day, target_uri=url, **defect)
        for record_id, day, url, defect in responses
    ]
    records += [
        make_revisit(record_id, day, target_uri=f"{url}?utm_source=x#top")
        for record_id, day, url in revisits
    ]

    def get_expected(revisit_day, revisit_url):
        candidates = [
            (day, record_id)
            for record_id, day, url, defect in responses
            if url == revisit_url and day < revisit_day and not defect
        ]
        return (
            ("resolved", f"body of {max(candidates)[1]}".encode())
            if candidates
            else ("no_earlier_response", None)
        )

    assert resolve_records(spark, records, "outcome", "payload") == {
        record_id: get_expected(day, url) for record_id, day, url in revisits
    }


def test_http_cache_validators_determine_outcome(spark):
    strong_etag, weak_etag, other_etag = [
        ("ETag", value) for value in ('"1"', 'W/"1"', '"2"')
    ]
    monday, friday = [
        ("Last-Modified", day) for day in ("Mon, 05 Jan 2026", "Fri, 09 Jan 2026")
    ]
    cases = [
        ([strong_etag, monday], [("etag", ' "1" '), friday], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([strong_etag, monday], [monday], "resolved"),
        (None, [], "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        ([strong_etag, monday], [other_etag, monday], "validator_mismatch"),
        ([monday], [strong_etag, friday], "validator_mismatch"),
        ([strong_etag], None, "unverifiable"),
        ([monday], [strong_etag], "unverifiable"),
    ]
    records = [
        make_response(f"f{n}", 0, headers, target_uri=f"{PAGE}{n}")
        for n, (headers, _, _) in enumerate(cases)
    ]
    records += [
        make_revisit(f"{n}", 1, headers, target_uri=f"{PAGE}{n}")
        for n, (_, headers, _) in enumerate(cases)
    ]
    assert resolve_records(spark, records, "outcome", "payload") == {
        f"{n}": (outcome, b"body of f%d" % n if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    }


def test_merges_only_allowed_headers(spark):
    stored = [
        ("Content-Type", "text/html"),
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("X-Hop", "stored"),
    ]
    excluded = [
        ("Content-Length", "0"),
        ("Connection", "close, x-hop"),
        ("X-Hop", "fresh"),
        ("Keep-Alive", "5"),
    ]
    allowed = [("set-cookie", "b"), ("Expires", "soon"), ("Set-Cookie", "c")]
    merged = resolve_records(
        spark,
        [make_response("f", 0, stored), make_revisit("v", 1, excluded + allowed)],
        "http_headers",
    )["v"]
    assert list(map(tuple, merged)) == [stored[0], stored[1], stored[3], *allowed]


def test_handles_edge_case_records_and_empty_input(spark):
    records = [
        *[
            make_response("twice", 0, [None, (None, None)], payload=None),
            make_revisit("again", 2, [None, ("ETag", None)]),
        ]
        * 2,
        make_response(None, 1),
        make_response("undated", 1, warc_date=None),
        make_response("nowhere", 1, target_uri=None),
        make_response("untyped", 1, warc_type=None, http_status=None),
        make_revisit("no url", 2, target_uri=None),
        make_revisit("no date", 2, warc_date=None),
        make_revisit(
            "other profile",
            2,
            profile=NOT_MODIFIED.replace(
                "server-not-modified", "identical-payload-digest"
            ),
        ),
        make_response("large", 3, payload=b"x" * 5_000_000),
        make_revisit("of the large", 4),
    ]
    records_df = table(spark, RECORD_SCHEMA, records).withColumns(
        {name: F.lit(0) for name in ("url", "outcome", "stored", "row")}
    )
    assert as_dict(
        resolve_revisits(records_df), "record_id", "response_id", "payload"
    ) == {
        "again": ("twice", b""),
        "no url": (None, None),
        "no date": (None, None),
        "of the large": ("large", b"x" * 5_000_000),
    }
    assert resolve_records(spark, [], "outcome") == {}


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.ORG:80": "http://example.org/",
        " https://example.org:443/A/./b/../c/..#top ": "https://example.org/A/",
        "https://example.org:80/../a//b/": "https://example.org:80/a//b/",
        "http://example.org/%7eme/%2f%41%zz?": "http://example.org/~me/%2FA%zz",
        "http://example.org?b=2&utm_source=x&a=9&&a=1": "http://example.org/?a=9&a=1&b=2",
        "not a url": "not a url",
        "": "",
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in expected])
    assert (
        as_dict(
            urls_df.withColumn("canonical", canonicalize_url("url")), "url", "canonical"
        )
        == expected
    )


def make_warc_record(record_id, warc_type, day, block, extra_fields=""):
    fields = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: <{PAGE}>\r\n{extra_fields}"
    header = f"WARC/1.1\r\n{fields}WARC-Date: 2026-01-0{day}T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_resolves_revisit_across_plain_and_compressed_files(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\nnot a record"
    ok_response = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nVary: a,\r\n\tb\r\n\r\n' + body
    members = [
        make_warc_record("info", "warcinfo", 1, b"software: none"),
        make_warc_record("page", "response", 1, ok_response),
    ]
    (tmp_path / "first crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members))
    )
    not_modified_response = b'HTTP/1.1 304\r\nETag: "1"\r\n\r\n'
    revisit = make_warc_record(
        "again",
        "revisit",
        3,
        not_modified_response,
        f"WARC-Profile: {NOT_MODIFIED}\r\n",
    )
    (tmp_path / "second.warc").write_bytes(
        revisit + make_warc_record("cut off", "response", 2, ok_response)[:-9]
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    records_df = read_warc(spark, str(tmp_path))
    assert as_dict(records_df, "record_id", "http_status", "truncated") == {
        "info": (None, None),
        "page": (200, None),
        "again": (304, None),
        "cut off": (200, "unspecified"),
    }
    [resolved] = resolve_revisits(records_df).collect()
    assert (resolved.url, resolved.response_id, resolved.payload) == (
        PAGE,
        "page",
        body,
    )
    assert list(map(tuple, resolved.http_headers)) == [
        ("Vary", "a, b"),
        ("ETag", '"1"'),
    ]
