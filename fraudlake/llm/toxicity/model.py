"""A toxicity score for whole documents, built from the significance of their toxic passages."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.arrays import chunk_slices, iter_text_chunks
from fraudlake.llm.corpus import documents, sanitized_text, select_texts, workspace
from fraudlake.llm.toxicity.lexicon import fit_lexicons
from fraudlake.llm.toxicity.segments import SEGMENTS_SCHEMA, Lexicon
from fraudlake.storage import materialize

SIGNIFICANCE_LEVEL = 0.05

_NUM_FOLDS = 4
_PROBABILITY_EPSILON = 0.001


@dataclass(frozen=True)
class GumbelDistribution:
    """The Gumbel law of segment scores in clean text (Karlin and Altschul, 1990).

    In ``n`` tokens, chance gives ``rate * n * exp(-s)`` segments whose log-odds are ``s`` or more.
    """

    rate: float

    def surprise(self, log_odds: Column, n_tokens: Column) -> Column:
        """Minus the logarithm of the chance that a clean text of this length has such a segment."""
        excess = log_odds - F.log(self.rate * n_tokens)
        return F.when(excess > 30, excess).otherwise(-F.log(-F.expm1(-F.exp(-excess))))

    def evidence(self, scan: Column) -> Column:
        """The surprise of all of a text's segments together, on a logarithmic scale; 0 if it has none."""
        surprises = F.transform(
            scan["segments"],
            lambda each: self.surprise(each["log_odds"], scan["n_tokens"]),
        )
        return F.log1p(
            F.aggregate(surprises, F.lit(0.0), lambda total, each: total + each)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the law of its segments in clean text, and the corners of the curve from evidence to score."""

    lexicon: Lexicon
    chance: GumbelDistribution
    curve: Sequence[tuple[float, float]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Per document: ``doc_id``, ``score`` as the chance that it is toxic, and its significant ``passages``.

        A passage has ``start`` and ``end`` in code points, ``log_odds`` and ``p_value``. Only the text is looked
        at, all of it, and nothing is shuffled. Null or empty text scores like any text without a toxic term. Rows
        without a ``doc_id`` take no part, rows that repeat one are one document, other columns are ignored, and
        no rows give no rows.
        """
        scan = F.col("scan")

        def with_p_value(segment: Column) -> Column:
            return segment.withField(
                "p_value",
                F.exp(-self.chance.surprise(segment["log_odds"], scan["n_tokens"])),
            )

        passages = F.filter(
            F.transform(scan["segments"], with_p_value),
            lambda p: p["p_value"] <= SIGNIFICANCE_LEVEL,
        )
        scanned = select_texts(docs).withColumn("scan", self._scan(F.col("text")))
        return scanned.select(
            "doc_id", self._probability(scan).alias("score"), passages.alias("passages")
        )

    def without_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The documents, with all their columns, whose :meth:`score` is below ``threshold``."""
        scanned = documents(docs).select(
            F.struct("*").alias("row"), self._scan(sanitized_text()).alias("scan")
        )
        return scanned.filter(self._probability(F.col("scan")) < threshold).select(
            "row.*"
        )

    def _scan(self, text: Column) -> Column:
        lexicon = self.lexicon

        def scan(batch: pa.Array) -> pa.Array:
            chunks = chunk_slices(pc.binary_length(batch).to_numpy())
            return pa.concat_arrays([lexicon.segments(batch[rows]) for rows in chunks])

        return F.arrow_udf(scan, SEGMENTS_SCHEMA)(text)

    def _probability(self, scan: Column) -> Column:
        def on_curve(evidence: Column) -> Column:
            rises = [
                (high - low)
                * F.least(
                    F.greatest((evidence - start) / (end - start), F.lit(0.0)),
                    F.lit(1.0),
                )
                for (start, low), (end, high) in pairwise(self.curve)
                if high > low
            ]
            return sum(rises, F.lit(self.curve[0][1]))

        # As a lambda's argument the evidence is worked out once, and not again for every rise.
        return F.transform(F.array(self.chance.evidence(scan)), on_curve)[0]


def is_held_out() -> Column:
    """Whether a ``doc_id`` is in the fixed quarter whose labels are kept for judging models, and never fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 40_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    At most ``max_training_rows`` of them are used, drawn by a seeded hash. Each is calibrated against a lexicon
    that has not seen it. Other label values count for nothing, and a document labelled both ways is toxic.
    Without both classes every text gets the same score: nearly 1 if all labels are toxic, and else nearly 0.
    """
    corpus = select_texts(docs)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    verdicts = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    sample = (
        verdicts.join(corpus, "doc_id", "left_semi")
        .orderBy(draw, "doc_id")
        .limit(max_training_rows)
    )
    with workspace(docs.sparkSession):
        folded = materialize(
            sample.withColumn("fold", F.pmod(draw, F.lit(_NUM_FOLDS)).cast("int"))
        )
        labelled = materialize(corpus.join(F.broadcast(folded), "doc_id"))
        *unseen, lexicon = fit_lexicons(labelled, _NUM_FOLDS)
        scans = materialize(_cross_fitted_scans(labelled, unseen))
        chance = _fit_gumbel(scans.filter(~F.col("is_toxic")).select("scan.*"))
        evidence = F.round(chance.evidence(F.col("scan")), 2)
        points = (
            scans.groupBy(evidence).agg(F.count_if("is_toxic"), F.count("*")).collect()
        )
    return ToxicityModel(
        lexicon, chance, _fit_isotonic_curve(sorted(points) or [(0.0, 0, 1)])
    )


def _cross_fitted_scans(labelled: DataFrame, unseen: Sequence[Lexicon]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for fold in chunk["fold"].unique():
                rows = chunk.filter(pc.equal(chunk["fold"], fold))
                yield rows.select(["is_toxic"]).append_column(
                    "scan", unseen[fold.as_py()].segments(rows["text"])
                )

    return labelled.mapInArrow(
        scan, f"is_toxic boolean, scan struct<{SEGMENTS_SCHEMA}>"
    )


def _fit_gumbel(clean: DataFrame) -> GumbelDistribution:
    """Match the law to how many segments score above the mean; one is added in case there is none."""
    scores = clean.select(F.explode("segments.log_odds").alias("log_odds"))
    level = round(scores.agg(F.avg("log_odds")).first()[0] or 0.0, 3)
    peaks, [tokens] = (
        scores.filter(F.col("log_odds") > level - 0.001).count(),
        clean.agg(F.sum("n_tokens")).first(),
    )
    return GumbelDistribution((peaks + 1) / (tokens or 1) * math.exp(level))


def _fit_isotonic_curve(
    points: Sequence[tuple[float, int, int]],
) -> list[tuple[float, float]]:
    """Isotonic regression of the toxic share on evidence: neighbours are pooled until the shares rise."""
    pools = []
    for evidence, toxic, rows in points:
        start = evidence
        while pools and pools[-1][2] * rows >= toxic * pools[-1][3]:
            start, _, more_toxic, more_rows = pools.pop()
            toxic, rows = toxic + more_toxic, rows + more_rows
        pools.append((start, evidence, toxic, rows))
    corners = [(edge, toxic / rows) for *edges, toxic, rows in pools for edge in edges]
    return [
        (edge, min(max(share, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON))
        for edge, share in corners
    ]
