"""Annotated sentences for training a PII detector when no labelled data is available. All values are synthetic."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.privacy.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from fraudlake.llm.privacy.generators import extract_digits, luhn_sum

# Placeholders: # = digit, N = digit from 2 to 9, O = octet, H = hex group, W = word, L = Luhn check digit.
PII_TEMPLATES = {
    "email": (
        *("W@W.com", "W.W##@W.W.org", "Wé.W@W.fr", "W@Wü.de", "W @ W.com"),
        *("W [at] W [dot] com", "W.W(at)W.de", "W##[at]W[.]org", "W at W dot com"),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "H:H:H:H:H:H:H:H",
        "H:H::H:H",
        "H:H::H",
    ),
    "card": (
        *(
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "6###.####.####.###L",
        ),
        *(
            "37## ###### ####L",
            "34##-######-####L",
            "36## ###### ###L",
            "###############L",
        ),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "+N# ## #######",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ),
        *(
            "(0N#) #### ####",
            "0N ## ## ## ##",
            "0N# #### ####",
            "00N# ## #######",
            "0N##/#######",
        ),
    ),
}
CONTEXTUAL_PII_TEMPLATES = {
    "email": ("W@W",),
    "card": ("37############L", "4###########L", "4### #### #### ####"),
    "phone": (
        "N#########",
        "0N#########",
        "N## ### ####",
        "N## ### ###",
        "N##-####",
        "N## ## ## ##",
    ),
}
NON_PII_TEMPLATES = {
    "email": ("W at W.W", "W at W.com", "W@#.##.#", "## @ #.##"),
    "ip": ("##:##", "##:##:##", "#.##.N###.#", "##.#.9##.###", "N:N"),
    "card": (
        "17###########",
        "978-#-###-#####-#",
        "HHHHHHHH",
        "N#####################",
        "####",
    ),
    "phone": (
        *(
            "20##-0N-1#",
            "0N.0N.20##",
            "0N/1#/19##",
            "19##-20##",
            "20##-0N-1# 1#:##",
            "(19##) ###-###",
        ),
        *(
            "N###.##",
            "N#.######",
            "N,###,###",
            "N####",
            "$N######",
            "# # # # # # # #",
            "0.#########",
        ),
        *("0####", "0###############", "000##########", "N###############"),
    ),
}
_KEYWORD_SEPARATORS = (" ", ": ", " no. ", " is ", " = ", " me on ", " number ")
_VALUE_SUFFIXES = (" W W", ". W", ", W", "\nW", ") W", "", "!")


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``doc_id``, ``text`` and the value's ``kind``, ``start`` and ``end``. ``kind`` is null for non-PII."""
    groups = {
        "always": PII_TEMPLATES,
        "cued": CONTEXTUAL_PII_TEMPLATES,
        "never": NON_PII_TEMPLATES,
    }
    cases = [
        (label_rule, kind, template)
        for label_rule, group in groups.items()
        for kind, templates in group.items()
        for template in templates
    ]

    def choose_by_hash(options: Sequence[str], salt: str) -> Column:
        return F.lit(list(options))[
            F.pmod(F.hash(F.lit(seed), "id", F.lit(salt)), F.lit(len(options)))
        ]

    label_rule, kind, template = [
        choose_by_hash(options, "case") for options in zip(*cases)
    ]
    sampled = spark.range(n_sentences).withColumns(
        {"when": label_rule, "kind": kind, "form": template}
    )
    context = choose_by_hash(("none", "none", "cue", "impersonal"), "context")
    pii_keyword = F.coalesce(
        *[
            F.when(F.col("kind") == name, choose_by_hash(keywords, "cue"))
            for name, keywords in CONTEXT_KEYWORDS.items()
        ]
    )
    keyword = F.when(context == "cue", pii_keyword).when(
        context == "impersonal", choose_by_hash(NON_PII_KEYWORDS, "cue")
    )
    prefix = F.concat(
        F.lit("W W, "),
        F.coalesce(
            F.concat(keyword, choose_by_hash(_KEYWORD_SEPARATORS, "link")), F.lit("")
        ),
    )
    parts = {
        "lead": prefix,
        "value": F.col("form"),
        "tail": choose_by_hash(_VALUE_SUFFIXES, "tail"),
    }
    filled = sampled.withColumns(
        {
            name: _fill_template(part, F.lit(f"{seed} {name}"))
            for name, part in parts.items()
        }
    )
    check_digit = F.pmod(
        -luhn_sum(extract_digits(F.translate("value", "L", "0"))), F.lit(10)
    ).cast("string")
    is_pii = (F.col("when") == "always") | (F.col("when") == "cued") & (
        context == "cue"
    )
    return filled.select(
        F.col("id").alias("doc_id"),
        F.concat("lead", F.replace("value", F.lit("L"), check_digit), "tail").alias(
            "text"
        ),
        F.when(is_pii, F.col("kind")).alias("kind"),
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )


def _fill_template(template: Column, salt: Column) -> Column:
    def fill_placeholder(symbol: Column, position: Column) -> Column:
        def hash_mod(modulus: int) -> Column:
            return F.pmod(F.xxhash64(salt, "id", position), F.lit(modulus))

        word = F.translate(
            F.lower(F.conv(hash_mod(26**5), 10, 26)),
            string.digits,
            string.ascii_lowercase[-10:],
        )
        replacements = {
            "#": hash_mod(10),
            "N": 2 + hash_mod(8),
            "O": hash_mod(256),
            "H": F.lower(F.hex(hash_mod(1 << 16))),
            "W": word,
        }
        return F.coalesce(
            *[
                F.when(symbol == key, value.cast("string"))
                for key, value in replacements.items()
            ],
            symbol,
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
