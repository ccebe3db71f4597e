"""Learn a lexicon of toxic terms using log-odds with Dirichlet priors (Monroe, Colaresi and Quinn, 2008)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.arrays import hash_strings, splitmix64_mix, iter_text_chunks
from fraudlake.llm.toxicity.segments import (
    STEM_LENGTHS,
    STEM_MARK,
    Lexicon,
    tokenize_texts,
)
from fraudlake.storage import materialize

# Prior pseudocount added to every term, split between the classes in proportion to their sizes.
_PRIOR_OCCURRENCES = 1.0
# A term needs high log-odds and a log-likelihood ratio rarely reached by chance across the whole vocabulary.
_LEAST_LOG_ODDS, _LEAST_SIGNIFICANCE = 2.5, 12.0
# Caps the lexicon at one million terms per form (whole token or stem length), regardless of corpus size.
_MIN_TOXIC_FRACTION = 1e-6
_MAX_BACKGROUND_LOG_ODDS = -0.01
# Stems up to this length are also prefixes of unrelated words.
_SHORT_STEM_LETTERS = 4


def fit_lexicons(labelled_df: DataFrame, n_folds: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds, from ``text``, ``is_toxic`` and ``fold``.

    Token occurrences are deduplicated by their left and right neighbours, so duplicates, near-duplicates and
    repeated lines of a toxic document do not make its harmless words look toxic. A short stem's toxic count excludes
    its top word, so it needs several words to qualify and ``trash`` alone does not flag ``travel``.
    """
    contexts_df = labelled_df.mapInArrow(
        _extract_token_contexts,
        "token string, neighbours int, is_toxic boolean, fold int",
    )
    deduped_df = contexts_df.groupBy("token", "neighbours", "is_toxic").agg(
        F.min("fold").alias("fold")
    )
    count_exprs = {
        f"{label}_{held_out_fold}": F.count_if(
            has_label & (F.col("fold") != held_out_fold)
        )
        for held_out_fold in range(n_folds + 1)
        for label, has_label in {
            "toxic": F.col("is_toxic"),
            "clean": ~F.col("is_toxic"),
        }.items()
    }
    token_counts_df = deduped_df.groupBy("token").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    stems = [
        F.concat(F.substring("token", 1, length), F.lit(STEM_MARK))
        for length in (0, *STEM_LENGTHS)
    ]
    is_short_stem = F.col("term").endswith(STEM_MARK) & (F.length("term") - 1).between(
        1, _SHORT_STEM_LETTERS
    )

    def compute_adjusted_count(count_col: str) -> Column:
        excluded_count = (
            F.when(is_short_stem, F.max(count_col)).otherwise(0)
            if count_col.startswith("toxic")
            else 0
        )
        return (F.sum(count_col) - excluded_count).alias(count_col)

    term_counts_df = (
        token_counts_df.withColumn(
            "term", F.explode(F.array_distinct(F.array(F.col("token"), *stems)))
        )
        .groupBy("term")
        .agg(*map(compute_adjusted_count, count_exprs))
    )
    counts_df = materialize(term_counts_df.filter(F.col(f"toxic_{n_folds}") > 1))
    return [
        _build_lexicon(
            counts_df.selectExpr("term", f"toxic_{n} toxic", f"clean_{n} clean")
        )
        for n in range(n_folds + 1)
    ]


def _extract_token_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_texts(chunk["text"])
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(words.word_offsets))
        hashes = hash_strings(words.vocabulary)[words.codes]
        left_hashes = np.roll(hashes, 1) * (np.diff(doc_indices, prepend=-1) == 0)
        right_hashes = np.roll(hashes, -1) * (np.diff(doc_indices, append=-1) == 0)
        yield pa.record_batch(
            {
                "token": words.vocabulary.take(words.codes),
                "neighbours": (splitmix64_mix(left_hashes) + right_hashes).astype(
                    np.int32
                ),
                "is_toxic": chunk["is_toxic"].take(doc_indices),
                "fold": chunk["fold"].take(doc_indices),
            }
        )


def _build_lexicon(counts_df: DataFrame) -> Lexicon:
    # The empty stem matches every token, so its row holds the total token counts.
    totals = counts_df.filter(F.col("term") == STEM_MARK).collect()
    if not totals or not totals[0].toxic or not totals[0].clean:
        return Lexicon([], [], _MAX_BACKGROUND_LOG_ODDS)
    [(_, total_toxic, total_clean)] = totals
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)
    log_odds = F.log(toxic / toxic_rate + _PRIOR_OCCURRENCES) - F.log(
        clean / (1 - toxic_rate) + _PRIOR_OCCURRENCES
    )
    log_likelihood_ratio = sum(
        observed
        * F.log(
            F.greatest(observed, F.lit(1))
            / (F.greatest(toxic + clean, F.lit(1)) * class_prior)
        )
        for observed, class_prior in [(toxic, toxic_rate), (clean, 1 - toxic_rate)]
    )
    is_toxic_term = (log_odds >= _LEAST_LOG_ODDS) & (
        log_likelihood_ratio >= _LEAST_SIGNIFICANCE
    )
    frequent_df = counts_df.filter(toxic >= _MIN_TOXIC_FRACTION * total_toxic)
    term_rows = sorted(
        frequent_df.filter(is_toxic_term).withColumn("log_odds", log_odds).collect()
    )
    # Non-lexicon tokens are rarer in toxic text by roughly the excess probability mass of any one form's terms.
    excess_mass = Counter()
    for row in term_rows:
        form = len(row.term) if row.term.endswith(STEM_MARK) else "whole token"
        excess_mass[form] += row.toxic / total_toxic - row.clean / total_clean
    background = min(
        math.log1p(-min(max(excess_mass.values(), default=0), 0.99)),
        _MAX_BACKGROUND_LOG_ODDS,
    )
    return Lexicon(
        [row.term for row in term_rows], [row.log_odds for row in term_rows], background
    )
