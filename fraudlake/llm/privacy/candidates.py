"""Extract candidate PII spans and compute their format and context features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm.privacy.generators import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    PREFILTER_PATTERN,
    extract_digits,
    has_only_octets,
    is_card_number,
)

# Context keywords for each PII kind (English, German, French and Spanish), and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "mailto",
        "contact",
        "write to",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "ipv4", "ipv6", "host", "server", "client", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "tél",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "version",
    "build",
    "total",
    "rechnung",
    "pedido",
)

_CONTEXT_CHARACTERS = 32
_MIN_SPAN_LENGTH = len("a@b.c")
_SPAN_COUNT_PATTERNS = {
    "letters": r"\p{L}",
    "numbers": "[0-9]+",
    "spaces": " ",
    "dashes": "-",
    "dots": r"\.",
    "colons": ":",
    "slashes": "/",
}
_SPAN_FLAG_PATTERNS = {
    "has_at_sign": "@",
    "is_disguised": r"(?i)[\[({<](?:at|dot|[@.])[\])}>]| dot ",
    "has_domain_ending": r"(?i)(?:\.|dot\W{1,2})\p{L}{2,}$",
    "has_double_colon": "::",
    "has_area_code": r"\([0-9]+\)",
    "starts_with_zero": r"^\(?0",
    "starts_like_card": "^[3-6]",
    "is_north_american": r"^(?:1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}$",
    "holds_date": r"(?<![0-9])(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?![0-9])",
}


def features() -> dict[str, Column]:
    """Return feature expressions by name, computed from the ``value``, ``kind``, ``before`` and ``after`` columns."""
    value, kind, before, after = map(F.col, ("value", "kind", "before", "after"))
    return {
        **{f"is_{name}": kind == name for name in PII_KINDS},
        "characters": F.length(value),
        "digits": F.length(extract_digits(value)),
        **{
            name: F.regexp_count(value, F.lit(pattern))
            for name, pattern in _SPAN_COUNT_PATTERNS.items()
        },
        **{name: value.rlike(pattern) for name, pattern in _SPAN_FLAG_PATTERNS.items()},
        "passes_luhn": is_card_number(value, fewest_digits=13),
        "has_only_octets": has_only_octets(value),
        "follows_cue": F.coalesce(
            *[
                F.when(kind == name, _contains_keyword(before, keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        "follows_impersonal_cue": _contains_keyword(before, NON_PII_KEYWORDS),
        "is_fragment": before.rlike(r"(?:[\p{L}\p{N}\p{Sc}]|[0-9][.,:/-])\z")
        | after.rlike(r"^(?:\p{L}|[.,/-]?[0-9])"),
    }


def extract_candidate_spans(corpus: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end``, ``is_proven`` and the :func:`features` of each candidate.

    Document ids must be unique. Offsets are in code points and come from a running sum of match and gap lengths,
    so the cost is linear in the text length and only narrow feature rows are shuffled.
    """
    value = F.col("value")
    generator_index = F.col("generator")
    matches_by_generator = F.array(
        *[
            F.regexp_extract_all("text", F.lit(gen.pattern), 0)
            for gen in CANDIDATE_GENERATORS
        ]
    )
    gaps = F.split(
        "text", F.lit([gen.pattern for gen in CANDIDATE_GENERATORS])[generator_index]
    )
    matches_with_context = F.arrays_zip(
        "values", "gaps", F.slice("gaps", 2, F.size("gaps")).alias("next_gaps")
    )
    matches = (
        corpus.filter(F.col("text").rlike(PREFILTER_PATTERN))
        .select(
            "doc_id",
            "text",
            F.posexplode(matches_by_generator).alias("generator", "values"),
        )
        .filter(F.size("values") > 0)
        .withColumn("gaps", gaps)
        .select(
            "doc_id",
            "generator",
            F.posexplode(matches_with_context).alias("number", "match"),
        )
        .filter(F.col("match.values").isNotNull())
        .withColumns(
            {
                "kind": F.lit([gen.kind for gen in CANDIDATE_GENERATORS])[
                    generator_index
                ],
                "value": F.col("match.values"),
                "before": F.right("match.gaps", F.lit(_CONTEXT_CHARACTERS)),
                "after": F.left("match.next_gaps", F.lit(_CONTEXT_CHARACTERS)),
            }
        )
    )
    format_checks = [
        F.when(generator_index == i, gen.proof(value))
        for i, gen in enumerate(CANDIDATE_GENERATORS)
        if gen.proof
    ]
    feature_cols = features()
    with_features = matches.select(
        *("doc_id", "generator", "number", "kind"),
        (F.length("match.gaps") + F.length(value)).alias("advance"),
        F.coalesce(*format_checks, F.lit(False)).alias("is_proven"),
        *[feature.cast("int").alias(name) for name, feature in feature_cols.items()],
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "generator").orderBy("number")
    )
    with_offsets = (
        with_features.repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.expr("end - characters"))
    )
    return with_offsets.filter(F.col("characters") >= _MIN_SPAN_LENGTH).select(
        "doc_id", "kind", "start", "end", "is_proven", *feature_cols
    )


def _contains_keyword(context: Column, keywords: tuple[str, ...]) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")
