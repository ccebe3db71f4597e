"""URL canonicalization: map equivalent URLs to a single form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#\s]*)([^?#]*?)(?:\?([^#]*?))?\s*(?:#|\z)"
)
_DEFAULT_PORT_PATTERN = r"^(?:(http://.*):80|(https://.*):443|(.*):)$"
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)="
_UNRESERVED_ESCAPE_PATTERN = r"^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL per RFC 3986, sort its query parameters, and strip the fragment and tracking parameters.

    Lowercases the scheme and host, removes default ports and dot segments, and normalizes percent-encoding.
    Preserves anything a server may treat as significant: the scheme, ``www``, path case, a trailing slash, and
    the order of a repeated parameter's values. Nulls and non-URL strings are returned unchanged.
    """
    scheme, authority, path, query = [
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    ]
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), authority)),
        _DEFAULT_PORT_PATTERN,
        "$1$2$3",
    )
    base_url = F.concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    normalized_query = F.nullif(
        _normalize_query_params(_normalize_percent_encoding(query)), F.lit("")
    )
    return F.coalesce(
        F.when(scheme != "", F.concat_ws("?", base_url, normalized_query)), url
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = F.upper(F.substring(part, 1, 3))
        suffix = F.substr(part, F.lit(4))
        normalized = F.when(
            escape.rlike(_UNRESERVED_ESCAPE_PATTERN), F.try_url_decode(escape)
        ).otherwise(escape)
        return F.when(
            part.rlike(r"^%\p{XDigit}{2}"), F.concat(normalized, suffix)
        ).otherwise(part)

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, segment)
        return (
            F.when(segment == "/..", parent).when(segment == "/.", acc).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"(^|/\.\.?)\z", "$1/")
    return F.aggregate(F.split(terminated_path, "(?=/)"), F.lit(""), apply_segment)


def _normalize_query_params(query: Column) -> Column:
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed_params = F.transform(
        params,
        lambda param, i: F.struct(
            F.substring_index(param, "=", 1), i, param.alias("text")
        ),
    )
    return F.array_join(F.sort_array(keyed_params)["text"], "&")
