"""Mix sources to target weights by Sainte-Lague apportionment, using only built-in DataFrame functions.

1. Set each source's target to its weighted share of the mix, capped by the repeat limit.
2. Split the mix into blocks with equal word counts. Assign each block to the source with the highest
   quotient ``target / (2 * blocks_so_far + 1)``, filling the shards in order. This gives every shard
   integer quotas without accumulating rounding error.
3. Use the seed to arrange each source's documents in a circular sequence of blocks (a ring) and pick a
   start block. Each shard takes its quota from the blocks that follow, wrapping around if needed.

Global sorts are limited to tables with one row per source, or per source and shard. Each ring is partitioned
into many hash ranges (bands) that are sorted independently, so heavily skewed source sizes are safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.tables import (
    sum_by_band,
    get_shuffle_partitions,
    unpack_document,
    with_prefix_sums,
)
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BANDS_PER_PARTITION = 4


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a weight column by looking up each source name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_idx % len(weights))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``quotas`` holds the number of ``blocks`` per ``source`` and ``shard``."""

    quotas: DataFrame
    rows: DataFrame
    bands: DataFrame
    max_repeats: int
    block_words: int

    def amounts(self) -> DataFrame:
        """Return each document with its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

        Existing columns with these names are overwritten.
        """
        return unpack_document(
            self._placed(self.rows).select(
                "document", "size", "source_size", "target", "taken"
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents with their original columns, one row per use.

        A source's selection may start and end mid-document, so those two documents are rounded to a whole
        number of uses. Only their two boundary bands are shuffled. Within any other band, all documents have
        the same repeat count and are replicated without a shuffle.
        """
        docs_df = self._selection_ends().attach(self.rows.filter("has_words"))
        is_boundary = expr("band IN (start_band, stop_band)")
        interior_df = docs_df.filter(~is_boundary).selectExpr(
            "document", "laps + int(band < stop_band) - int(band < start_band)"
        )
        boundary_df = self._placed(docs_df.filter(is_boundary)).selectExpr(
            "document", "round(taken / size)"
        )
        copies_df = interior_df.union(boundary_df).toDF("document", "copies")
        return copies_df.select(
            inline(array_repeat("document", col("copies").cast("int")))
        )

    def pieces(self) -> DataFrame:
        """Return the exact document slices in each block: shard, source, block, doc_id, first_word (0-based) and words."""
        uses_df = self._placed(self.rows).select(
            "source", "document.doc_id", "shard_ends", inline("uses")
        )
        block_ids = expr(
            f"sequence(start DIV {self.block_words}, (end - 1) DIV {self.block_words})"
        )
        start = greatest("start", col("block") * self.block_words)
        end = least("end", (col("block") + 1) * self.block_words)
        return uses_df.withColumn("block", explode(block_ids)).select(
            size(
                F.filter("shard_ends", lambda shard_end: shard_end <= col("block"))
            ).alias("shard"),
            "source",
            "block",
            "doc_id",
            (start - col("origin")).alias("first_word"),
            (end - start).alias("words"),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the ``uses`` ranges and the ``taken`` word count. ``df`` must contain only complete bands."""
        offsets_df = with_prefix_sums(df, ["ring"], ["draw"], ["size"], self.bands)
        words_taken = aggregate(
            "uses", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        return offsets_df.withColumn(
            "uses", _usage_ranges(self.max_repeats)
        ).withColumn("taken", words_taken)

    def _selection_ends(self) -> Lookup:
        """Build a per-ring lookup of the selection's start band, stop band and number of wraparounds."""
        running_size = F.sum("size").over(Window.partitionBy("ring").orderBy("band"))
        bands_df = self.bands.filter("size > 0").withColumns(
            {"reach": running_size, "stop": expr("skipped + selected")}
        )
        boundaries_df = bands_df.groupBy(
            "ring", expr("stop DIV source_size").alias("laps")
        ).agg(
            expr("min(band) FILTER (WHERE reach > skipped)").alias("start_band"),
            expr("min(band) FILTER (WHERE reach > stop % source_size)").alias(
                "stop_band"
            ),
        )
        return Lookup.store(boundaries_df, ["ring"])


def mix_sources(
    documents: DataFrame,
    weights: Column,
    scale: float = 1.0,
    max_repeats: int = 2,
    shards: int = 8,
    block_words: int = 128,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix containing ``scale`` times the total word count of ``documents`` (doc_id, text, source).

    Build ``weights`` with ``weights_by_name`` or ``round_robin_weights``. No word is used more than
    ``max_repeats`` times. A source's shortfall is redistributed to the others by weight, so the mix is
    undersized only if all sources are exhausted. The result is deterministic for the same rows and seed.
    Only the columns in ``keep`` are returned. ``amounts`` shuffles them, so omitting ``text`` is much cheaper.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never selected.
    Duplicate rows and rows with a null id are treated as ordinary documents. Quotient ties go to the source
    that sorts first. Empty input gives an empty mix, and other columns do not affect the selection.
    """
    if min(max_repeats, shards, block_words) < 1 or scale < 0:
        raise ValueError(
            "max_repeats, shards and block_words must be positive, and scale not negative"
        )
    band_bits = (
        BANDS_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    ).bit_length()
    docs_df = documents.select(
        struct(*keep).alias("document"),
        # Wrap the source in an array to make the join key null-safe.
        array(col("source").cast("string")).alias("ring"),
        zeroifnull(regexp_count(col("text").cast("string"), lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        col("text").cast("string").rlike(WORD_PATTERN).alias("has_words"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("band", shiftright("draw", 64 - band_bits))
    band_totals_df = materialize(sum_by_band(docs_df, ["ring"], ["size"]))

    sources_df = band_totals_df.groupBy(col("ring")[0].alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _with_targets(
        sources_df.withColumn("weight", weights), scale, max_repeats
    )
    quotas_df = materialize(apportion_blocks(sources_df, shards, block_words))
    bands_df = band_totals_df.join(
        _select_blocks(quotas_df, max_repeats, block_words, seed), "ring"
    )
    return MixPlan(
        quotas_df.select("source", "shard", "blocks"),
        docs_df,
        bands_df,
        max_repeats,
        block_words,
    )


def _with_targets(sources_df: DataFrame, scale: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: the weight times a common level, capped at the source's capacity.

    Sources are exhausted in order of capacity per unit weight. Assuming that the first k are exhausted
    underestimates the level unless k is correct, so the true level is the maximum over all k.
    """
    capacity = col("source_size") * max_repeats
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    exhausted_words = zeroifnull(
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    exhausted_weight = zeroifnull(
        F.sum("weight").over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    word_budget = F.sum("source_size").over(global_window) * float(scale)
    level = try_divide(
        word_budget - exhausted_words,
        F.sum("weight").over(global_window) - exhausted_weight,
    )
    levels_df = sources_df.withColumn(
        "level", when(col("weight") > 0, level).otherwise(0.0)
    )
    target = greatest(
        least(capacity, col("weight") * F.max("level").over(global_window)), lit(0.0)
    )
    return levels_df.select("source", "source_size", target.alias("target"))


def apportion_blocks(sources_df: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Compute ``blocks`` and cumulative ``blocks_so_far`` per ``shard`` for each row of ``sources_df`` (source, target).

    With n sources and h blocks, a source with share p receives between p(h - n/2) and p(h + n/2) blocks.
    The lower bound is allocated up front, so only the quotients between the two bounds need ranking.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    total_words = F.sum("target").over(global_window)
    shares_df = sources_df.select(
        "*",
        zeroifnull(try_divide("target", total_words)).alias("share"),
        F.round(F.round(total_words, 3) / block_words).cast("long").alias("all_blocks"),
        (count("*").over(global_window) / 2).alias("slack"),
    )
    shards_df = shares_df.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    shards_df = shards_df.withColumn(
        "dealt", expr(f"all_blocks * (shard + 1) DIV {shards}")
    )
    shards_df = shards_df.withColumn(
        "sure", expr("greatest(0L, floor(share * (dealt - slack)))")
    )
    candidates_df = shards_df.withColumn(
        "held", explode(expr("sequence(sure, ceil(share * (dealt + slack)))"))
    )

    quotient = col("target") / (2 * col("held") + 1)
    remaining_blocks = col("dealt") - F.sum(
        when(col("held") == col("sure"), col("sure"))
    ).over(shard_window)
    is_allocated = (
        row_number().over(
            shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
        )
        <= remaining_blocks
    )
    totals = candidates_df.withColumn("won", is_allocated).groupBy(
        *sources_df.columns, "shard"
    )
    totals = totals.agg((F.min("sure") + count_if("won")).alias("blocks_so_far"))
    prev_total = lag("blocks_so_far", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return totals.withColumn("blocks", col("blocks_so_far") - prev_total)


def _select_blocks(
    quotas_df: DataFrame, max_repeats: int, block_words: int, seed: int
) -> DataFrame:
    """Compute each source's starting word offset in its ring and the number of words selected."""
    ring_blocks = greatest(expr(f"source_size DIV {block_words}"), lit(1))
    by_source = quotas_df.groupBy("source", "source_size", "target")
    return by_source.agg(
        sort_array(collect_list("blocks_so_far")).alias("shard_ends")
    ).withColumns(
        {
            "ring": array("source"),
            "skipped": pmod(xxhash64(lit(seed), "source"), ring_blocks) * block_words,
            "selected": least(
                array_max("shard_ends") * block_words, col("source_size") * max_repeats
            ),
        }
    )


def _usage_ranges(max_repeats: int) -> Column:
    """Return a document's offset (origin) and used range (start, end) in its source's selection, per pass over the ring."""

    def get_range_for_pass(pass_idx: int) -> Column:
        origin = col("size_before") + pass_idx * col("source_size") - col("skipped")
        start = greatest(origin, lit(0))
        end = least(origin + col("size"), "selected")
        return struct(origin.alias("origin"), start.alias("start"), end.alias("end"))

    return F.filter(
        array(*map(get_range_for_pass, range(max_repeats + 1))),
        lambda span: span.start < span.end,
    )
