"""Regex generators for candidate PII spans. They favour recall and may overlap; a model filters the matches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidates. Those that pass ``proof`` are always accepted."""

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        product = F.greatest(F.ascii(digit) - ord("0"), F.lit(0)) * (1 + position % 2)
        return product - 9 * (product > 9).cast("int")

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def is_card_number(value: Column, fewest_digits: int = 16) -> Column:
    """Check that the string has between ``fewest_digits`` and 19 digits and passes the Luhn check."""
    return F.length(extract_digits(value)).between(fewest_digits, 19) & (
        luhn_sum(extract_digits(value)) % 10 == 0
    )


def has_only_octets(value: Column) -> Column:
    """Check that no number in the string exceeds 255."""
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long texts.
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?[\[({<](?i:at|@)[\])}>] ?| @ | (?i:at) )"
_DOT = r"(?: ?[\[({<](?i:dot|\.)[\])}>] ?| (?i:dot) |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", has_only_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
    # Email addresses with accents, without a top-level domain, or obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?:@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+|{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++)",
    ),
    # Defanged IPv4, and IPv6.
    CandidateGenerator(
        "ip", rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){1,7}(?!\w)"
    ),
    # Grouped card numbers, even when followed by an expiry date that the generic card pattern would also consume.
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    # National phone numbers in any grouping.
    CandidateGenerator(
        "phone",
        r"\+?(?:\([0-9]{2,5}\)|[0-9]++)(?:[ ./-]?(?:\([0-9]{1,5}\)|[0-9]++)){0,6}+",
    ),
)
# Texts that do not match this pattern cannot match any generator and can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@:]|[\[({< ](?i:at)(?:[\])}>]| [\p{L}\p{N}-]++(?:\.\S| ?[\[({<]| (?i:dot) ))"
)
