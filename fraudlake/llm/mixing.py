"""Weighted source mixing in fixed-length blocks, using only DataFrame functions.

Each source's words are concatenated and split into blocks. Every output shard samples how many of its slots
go to each source. A source's slots are mapped through a pseudorandom permutation of its blocks, reshuffled
every epoch, and joined to the blocks by index. Document text is not moved until it is requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.values import null_as_zero
from fraudlake.llm.corpus import documents, sanitized_text, document_struct_with_text
from fraudlake.llm.layout import with_shuffled_offsets
from fraudlake.operators.ordered import OrderedGroups, sum_before
from fraudlake.session import task_count
from fraudlake.storage import materialize

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_CELL = 16


@dataclass(frozen=True)
class MixtureConfig:
    """Total budget and per-source cap (as multiples of corpus and source size), plus block and shard sizes."""

    total_share: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.total_share, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"shares must not be negative, nor blocks and shards empty: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    - ``sources``: ``source``, ``weight``, ``source_size`` and ``target``, the last two in words.
    - ``documents``: ``doc_id``, ``source`` and ``size``.
    - ``pieces``: spans of ``n_words`` words starting at ``first_word`` of a ``doc_id``, each placed at ``offset``
      in the block assigned to a ``slot`` of a ``shard``. ``epoch`` counts the passes over the source.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(map(float, weights)))[weight_index])
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Sample a mixture that meets each source's word target exactly, using no word more than ``ceil(max_epochs)`` times.

    The budget, ``total_share`` of all words, is split among sources by weight. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight. The result
    depends only on the input rows and the config, not on row order or partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty
    text has zero words. Rows with a null ``doc_id`` are dropped, rows sharing a ``doc_id`` count as one document,
    and other columns are ignored. Empty input produces empty output.
    """
    size = F.regexp_count(sanitized_text(), F.lit(r"\S+")).cast("long").alias("size")
    doc_sizes = materialize(
        documents(docs.select("doc_id", "text", "source")).select(
            "doc_id", _null_safe_source_key(), size
        )
    )
    sources = materialize(
        _with_quotas(_with_targets(doc_sizes, weights, config), config.block_words)
    )
    sampled = _assign_slots(sources, config).join(
        _map_blocks_to_documents(doc_sizes, config), ["origin", "block"]
    )
    pieces = sampled.filter(F.col("offset") < F.col("words_wanted")).select(
        *("shard", "slot", "offset", "origin.source", "epoch", "doc_id", "first_word"),
        F.least("n_words", F.col("words_wanted") - F.col("offset")).alias("n_words"),
    )
    return Mixture(
        sources.select("origin.source", "weight", "source_size", "target"),
        doc_sizes.select("doc_id", "origin.source", "size"),
        pieces,
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixture as rows of ``docs``, one for each contiguous document span sampled in an epoch.

    A document appears under its original ``doc_id`` in each epoch that samples it. If only some of its blocks
    were sampled, ``text`` is trimmed to their words and ``n_chars``, if present, is updated to match.
    """
    epoch_window = Window.partitionBy("doc_id", "epoch").orderBy("first_word")
    words_skipped = (
        F.col("first_word") + F.col("n_words") - F.sum("n_words").over(epoch_window)
    )
    spans = (
        mixture.pieces.repartition("doc_id")
        .withColumn("words_skipped", words_skipped)
        .groupBy("doc_id", "epoch", "words_skipped")
        .agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
        .join(mixture.documents, "doc_id")
    )
    doc_spans = (
        documents(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans, "doc_id")
    )
    words_with_whitespace = F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0)
    excerpt = F.array_join(
        F.slice(words_with_whitespace, F.col("first_word") + 1, F.col("n_words")), ""
    )
    output_row = F.when(
        F.col("n_words") < F.col("size"),
        document_struct_with_text(docs, F.col("row"), excerpt),
    ).otherwise(F.col("row"))
    return doc_spans.select(output_row.alias("row")).select("row.*")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size without a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute targets by water-filling to a common words-per-weight level. The windows process one row per source."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted_sources = source_sizes.join(
        weights.groupBy(_null_safe_source_key()).agg(F.max("weight").alias("weight")),
        "origin",
        "left",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(
        weight > 0, F.col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    saturation_level = F.try_divide(capacity, weight)
    preceding_window = Window.orderBy(saturation_level, "origin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = Window.orderBy(
        saturation_level.desc(), F.desc("origin")
    ).rowsBetween(Window.unboundedPreceding, 0)
    budget = F.sum("source_size").over(Window.partitionBy()) * float(config.total_share)
    # The level if only the preceding sources were saturated. The true level is the maximum of these.
    level = F.try_divide(
        budget - null_as_zero(F.sum(capacity).over(preceding_window)),
        F.sum(weight).over(remaining_window),
    )
    target = F.least(capacity, weight * F.max("level").over(Window.partitionBy()))
    return (
        weighted_sources.withColumn("level", level)
        .withColumn("target", target)
        .drop("level")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word and slot quotas, and its ticket range for weighted sampling (one ticket per slot)."""
    return (
        sources.withColumn("quota_words", F.round("target").cast("long"))
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .withColumn("epochs", F.expr("quota_words DIV greatest(source_size, 1)"))
        .withColumn(
            "rest",
            F.expr(
                f"(quota_words - epochs * source_size + {block_words - 1}) DIV {block_words}"
            ),
        )
        .withColumn("quota", F.expr("epochs * blocks + rest"))
        .withColumn(
            "first_ticket",
            F.sum("quota").over(Window.orderBy("origin")) - F.col("quota"),
        )
    )


def _map_blocks_to_documents(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the document spans in each block of each source, with their offsets within the block."""
    block_words = config.block_words
    doc_offsets = with_shuffled_offsets(
        doc_sizes.filter(F.col("size") > 0),
        "origin",
        "doc_id",
        F.col("size"),
        config.seed,
    )
    block = F.explode(
        F.expr(
            f"sequence(_position DIV {block_words}, (_position + size - 1) DIV {block_words})"
        )
    )
    block_start = F.col("block") * block_words
    doc_start = F.col("_position")
    start = F.greatest(block_start, doc_start)
    end = F.least(block_start + block_words, doc_start + F.col("size"))
    return doc_offsets.withColumn("block", block).select(
        *("origin", "block", "doc_id"),
        (start - doc_start).alias("first_word"),
        (end - start).alias("n_words"),
        (start - block_start).alias("offset"),
    )


def _multinomial_counts(
    sources: DataFrame, num_slots: int, config: MixtureConfig
) -> DataFrame:
    """Sample a source for each slot, weighted by quota, and count the slots per shard and source."""
    spark = sources.sparkSession
    ticket = F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(max(num_slots, 1)))
    draws = spark.range(num_slots, numPartitions=task_count(spark)).withColumn(
        "ticket", ticket
    )
    bins_expr = f"sequence(first_ticket DIV {_TICKETS_PER_CELL}, (first_ticket + quota - 1) DIV {_TICKETS_PER_CELL})"
    binned_sources = sources.filter(F.col("quota") > 0).withColumn(
        "cell", F.explode(F.expr(bins_expr))
    )
    return (
        draws.withColumn("cell", F.expr(f"ticket DIV {_TICKETS_PER_CELL}"))
        .join(binned_sources, "cell")
        .filter("ticket >= first_ticket AND ticket < first_ticket + quota")
        .groupBy("origin", F.expr(f"id DIV {config.shard_blocks}").alias("shard"))
        .count()
    )


def _assign_slots(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Assign a source block to each shard slot, along with that source's remaining word quota.

    Sampling leaves a source slightly over or under its slot quota. Excess slots are dropped from the end and
    missing slots are added to random shards, so even a single-block source meets its target.
    """
    num_slots = sources.agg(F.sum("quota")).first()[0] or 0
    fallback_counts = sources.select(
        "origin", F.lit(None).cast("long").alias("shard"), F.col("quota").alias("count")
    )
    counts = materialize(
        _multinomial_counts(sources, num_slots, config).unionByName(fallback_counts)
    )
    ordered_counts = OrderedGroups.of(
        counts.withColumn("is_missing", F.isnull("shard")),
        ["origin"],
        ["is_missing", "shard"],
    )
    draw_ranges = ordered_counts.scan(first_draw=sum_before("count")).rows.join(
        sources, "origin"
    )
    draw_index = F.explode(
        F.expr("sequence(first_draw, least(first_draw + count, quota) - 1)")
    )
    # A few ranges explode into many slots, so the partition count must not be derived from their size in bytes.
    partitioned = draw_ranges.filter("first_draw < quota").repartition(
        task_count(sources.sparkSession), "origin", "shard"
    )
    epoch, index, full_blocks, random_key = map(
        F.col, ("epoch", "index", "full_blocks", "chance")
    )
    draws = partitioned.withColumn("draw", draw_index).withColumns(
        {
            "epoch": F.expr("draw DIV blocks"),
            "epoch_key": F.xxhash64(
                "origin", F.expr("draw DIV blocks"), F.lit(config.seed)
            ),
            "index": F.expr("draw % blocks"),
            "full_blocks": F.expr(f"source_size DIV {config.block_words}"),
            "chance": F.xxhash64(F.lit(config.seed), "origin", "draw"),
        }
    )
    random_shard = F.pmod(
        random_key, F.lit(max(1, -(-num_slots // config.shard_blocks)))
    )
    return draws.withColumn("shard", F.coalesce("shard", random_shard)).select(
        *("shard", "origin", "epoch"),
        (
            F.row_number().over(
                Window.partitionBy("shard").orderBy(random_key, "origin", "draw")
            )
            - 1
        ).alias("slot"),
        # A source's partial block stays last in every epoch, so the word count before any draw is known.
        F.when(
            index < full_blocks, permute_index(index, full_blocks, F.col("epoch_key"))
        )
        .otherwise(index)
        .alias("block"),
        (
            F.col("quota_words")
            - epoch * F.col("source_size")
            - index * config.block_words
        ).alias("words_wanted"),
    )
