"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated until its target is met, and split into
blocks with a fixed word count. Van der Corput points, mapped through the cumulative weights, assign
a source to each slot of the mix, and a source's n-th slot gets its n-th block. As a result, every
contiguous range of the schedule approximates the target proportions.

Throughout this module, a document's size is the word count of its full text, so null or empty texts
are never selected. Null sources and null ids are valid values. Rows with the same id, text and
source count as one document. Empty input produces empty output. Results are deterministic for a
given ``seed``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    least,
    lit,
    lpad,
    reverse,
    row_number,
    shiftright,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from tillbook.llm.documents import (
    document_key,
    replicate_documents,
    text_or_empty,
    split_into_words,
)
from tillbook.operators.joins import lookup_join, get_shuffle_partitions
from tillbook.sources.scratch import stage

MAX_EPOCHS = 3
BLOCK_WORDS = 1024

# Bin size for the range join between points and source intervals.
_POINTS_PER_CELL = 64


@dataclass(frozen=True)
class MixPlan:
    """The per-source targets and read schedule of a data mix.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target`` in words. ``schedule``
    has one row per document segment. Ordered by ``slot`` and ``position``, each row tells a trainer
    to read ``n_words`` starting at ``first_word`` of the ``document``, during epoch ``pass_no`` of
    its ``source``.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each ``document`` with its ``size``, source size, target and words ``taken``."""
        usage_df = self.schedule.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        enriched_df = lookup_join(self.sizes, self.sources.drop("source"), "source_key")
        return enriched_df.join(usage_df, "document", "left").select(
            "document",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Replicate each measured row as many times as the mix uses it, in no particular order.

        Texts are never truncated. A partial copy at the end of a source's target is included in
        full if at least half of it is scheduled.
        """
        n_copies = F.round(try_divide("taken", "size")).cast("int").alias("times")
        return replicate_documents(
            docs, document_key("source"), self.usage().select("document", n_copies)
        )


def measure_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's key, ``source`` and ``size``, so planning need not reread the text."""
    sizes_df = docs.select(
        document_key("source"),
        "source",
        _source_join_key(),
        size(split_into_words(text_or_empty())).cast("bigint").alias("size"),
    )
    return stage(sizes_df.distinct())


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in source order with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in weight_cycle])[
        source_idx % len(weight_cycle)
    ]
    return sizes_df.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count, given a ``weight`` per ``source``.

    No source is read more than ``max_epochs`` times, and any shortfall is redistributed to the
    others by weight. Sources without a positive weight are allocated nothing. Each source supplies
    its target rounded to the nearest word.
    """
    sources_df = stage(
        _with_block_quotas(
            _allocate_targets(sizes_df, weights_df, fraction, max_epochs), block_words
        )
    )
    schedule_df = _blocks(sizes_df, sources_df, block_words, seed).join(
        _assign_slots(sources_df), ["source_key", "block"]
    )
    return MixPlan(
        sizes_df,
        sources_df.select("source", "source_key", "source_size", "target"),
        schedule_df.select(
            "slot", "position", "source", "document", "pass_no", "first_word", "n_words"
        ),
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _allocate_targets(
    sizes_df: DataFrame, weights_df: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Distributing the words left after capping the first k
    sources gives a level that rises with k while those sources are saturated and then falls, so the
    maximum is the correct level. The unpartitioned windows only process one row per source.
    """
    positive_weights_df = (
        weights_df.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    remaining_words = F.sum("source_size").over(
        global_window
    ) * fraction - _sum_preceding(cap, saturation_window)
    remaining_weight = F.sum(weight).over(global_window) - _sum_preceding(
        weight, saturation_window
    )
    fair_share = zeroifnull(F.max("level").over(global_window) * weight)
    return (
        sizes_df.groupBy("source", "source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights_df, "source_key", "left")
        .withColumn(
            "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .withColumn("target", least(cap.cast("double"), fair_share))
    )


def _with_block_quotas(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight interval, measured in blocks."""
    return (
        sources_df.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("low", _sum_preceding(col("blocks"), Window.orderBy("source_key")))
        .withColumn("high", expr("low + blocks - 1"))
    )


def _assign_slots(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source, with ``block`` as its rank among that source's slots.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of the integers below 2^k,
    so each source gets exactly one slot per block. Points beyond the last block are unused.
    """
    total_blocks = sources_df.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(1, (total_blocks - 1).bit_length())
    bit_reversed = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
    points_df = (
        sources_df.sparkSession.range(1 << n_bits)
        .select(col("id").alias("slot"), bit_reversed.alias("point"))
        .withColumn("cell", expr(f"point div {_POINTS_PER_CELL}"))
    )
    cells = expr(
        f"explode(sequence(low div {_POINTS_PER_CELL}, high div {_POINTS_PER_CELL}))"
    )
    intervals_df = sources_df.filter("blocks > 0").select(
        "source_key", "low", "high", cells.alias("cell")
    )
    # Force a sort-merge join: the number of cells grows with the corpus, which Spark's size
    # estimate for the exploded table does not reflect.
    matched_df = points_df.join(intervals_df.hint("merge"), "cell").filter(
        "point BETWEEN low AND high"
    )
    slots_df = matched_df.select(
        "slot", "source_key", _range_bucket(sources_df, col("slot"), n_bits)
    )
    return _with_running_total(slots_df, lit(1), ["slot"], "block")


def _blocks(
    sizes_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled, repeated documents into segments at block boundaries."""
    shuffled_df = (
        sizes_df.filter("size > 0")
        .withColumn("draw", xxhash64("document", lit(seed)))
        .select("*", _range_bucket(sizes_df, col("draw"), 64))
    )
    offsets_df = _with_running_total(
        shuffled_df, col("size"), ["draw", "document"], "ahead"
    )
    quotas_df = sources_df.select("source_key", "source_size", "quota")
    epochs = expr("sequence(0, (quota - ahead - 1) div source_size)")
    blocks = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    return (
        lookup_join(offsets_df, quotas_df, "source_key", source=sizes_df)
        .filter("ahead < quota")
        .withColumn("pass_no", explode(epochs))
        .withColumn("start", expr("pass_no * source_size + ahead"))
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn("block", explode(blocks))
        .withColumn("position", expr(f"greatest(start, block * {block_words})"))
        .withColumn("first_word", expr("position - start"))
        .withColumn(
            "n_words", expr(f"least(stop, (block + 1) * {block_words}) - position")
        )
    )


def _range_bucket(df: DataFrame, sort_key: Column, key_bits: int) -> Column:
    """Bucket a uniform sort key by its leading bits, giving a few buckets per shuffle partition."""
    bucket_bits = get_shuffle_partitions(df).bit_length() + 1
    return shiftright(sort_key, max(0, key_bits - bucket_bits)).alias("stretch")


def _with_running_total(
    df: DataFrame, amount: Column, order_cols: list[str], output_col: str
) -> DataFrame:
    """Add an exclusive running total per source, using range buckets to spread it across tasks."""
    keys = ["source_key", "stretch"]
    source_window = Window.partitionBy("source_key").orderBy("stretch")
    bucket_offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(amount).alias("amount"))
        .select(*keys, _sum_preceding(col("amount"), source_window).alias("base"))
    )
    local_offset = _sum_preceding(
        amount, Window.partitionBy(*keys).orderBy(*order_cols)
    )
    return (
        df.join(bucket_offsets_df, keys)
        .withColumn(output_col, col("base") + local_offset)
        .drop("base", "stretch")
    )


def _sum_preceding(amount: Column, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding), lit(0))
