"""Mix sources to target weights by apportioning equal blocks of words.

Every source gets a word target from its weight. Documents are dealt into shards
by a seeded hash; in each shard the Sainte-Laguë rule hands equal-sized blocks to
the sources with the highest quotients, which gives whole-numbered quotas. Each
source then fills its quota with the first blocks of its own seeded document
order. A quota above the source's stock starts a further pass over its documents.

Only sizes are shuffled. The chosen blocks of a source and shard are described by
one row (whole passes, the document where the last pass stops and how many of its
words still count), so documents learn their share from a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.common import stored, words

#: Words in one block. Small blocks keep a source within about one block per shard of its target.
BLOCK_WORDS = 64
#: Shards are added until one holds about this many words.
SHARD_WORDS = 4_000_000


def repeating_weights(source: str, pattern: tuple[float, ...] = (3, 1, 2)) -> Column:
    """Weights that repeat ``pattern`` over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return F.element_at(F.array(*[F.lit(float(w)) for w in pattern]), (F.pmod(place - 1, F.lit(len(pattern))) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The sources share ``share`` times all words by weight. None gets more than
    ``max_repeats`` times its size; what it can't take goes to the others by
    weight. Sorted by how soon a source is full, the common level of words per
    weight is the one at which the next source is not full yet.
    """
    full_at = F.col("source_size") * max_repeats / F.col("weight")
    order = Window.orderBy("__full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    before = F.coalesce(F.sum(F.col("source_size") * max_repeats).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("__full_at", full_at)
        .withColumn("__level", (budget - before) / weight_left)
        .withColumn("__common", F.max(F.when(F.col("__level") <= F.col("__full_at"), F.col("__level"))).over(everything))
        .withColumn(
            "target",
            F.least(F.col("source_size") * F.lit(float(max_repeats)), F.coalesce(F.col("__common") * F.col("weight"), F.lit(float("inf")))),
        )
        .drop("__full_at", "__level", "__common")
    )


def apportion(votes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks`` to rows of (shard, source, votes) by the Sainte-Laguë rule.

    A shard has as many seats as its votes fill blocks. Seat k of a source has the
    quotient votes / (2k + 1); the highest quotients win. The winning divisor is
    known within half a seat per source, so all seats but a few per source are
    certain and only the contested ones are ranked.
    """
    shard = Window.partitionBy("shard")
    fair = F.col("votes") * F.col("__seats") / F.col("__all")
    slack = F.col("__parties") / (2 * F.greatest(F.col("__seats"), F.lit(1)))
    bounds = (
        votes.where("votes > 0")
        .withColumn("__all", F.sum("votes").over(shard))
        .withColumn("__parties", F.count(F.lit(1)).over(shard))
        .withColumn("__seats", F.round(F.col("__all") / block_words))
        .withColumn("__sure", F.greatest(F.lit(0), F.ceil(fair * (1 - slack) - 0.5) - 1).cast("long"))
        .withColumn("__most", (F.floor(fair * (1 + slack) + 0.5) + 1).cast("long"))
        .withColumn("__open", (F.col("__seats") - F.sum("__sure").over(shard)).cast("long"))
    )
    contested = bounds.withColumn("__seat", F.explode(F.sequence("__sure", "__most")))
    best = shard.orderBy((F.col("votes") / (2 * F.col("__seat") + 1)).desc(), F.col("source").asc_nulls_last(), "__seat")
    return (
        contested.withColumn("__won", (F.row_number().over(best) <= F.col("__open")).cast("long"))
        .groupBy("shard", "source")
        .agg((F.first("__sure") + F.sum("__won")).alias("blocks"))
    )


def plan_mix(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights=repeating_weights, share: float = 1.5, max_repeats: int = 2, seed: int = 17
) -> DataFrame:
    """``docs`` with size, source_size, target, whole passes and partly taken words of each document.

    Adds ``size``, ``source_size``, ``target``, ``passes`` (whole copies taken),
    ``part`` (first words taken once more) and ``taken``; input columns of these
    names are replaced. A null text has size 0 and is never taken. Null is a source
    of its own. Rows with the same id (or none) share their place in the order, and
    share a cut in proportion to their sizes. An empty table gives an empty result.
    """
    added = {"size", "source_size", "target", "passes", "part", "taken"}
    sized = docs.withColumns(
        {
            "__size": F.size(words(F.col(text_col))).cast("long"),
            "__source": F.col(source_col),
            "__place": F.xxhash64(F.lit(seed), F.col(id_col)),
            "__deal": F.xxhash64(F.lit(seed + 1), F.col(id_col)),
        }
    )
    lots = stored(
        sized.groupBy(F.col("__source").alias("source"), "__deal", "__place").agg(F.sum("__size").alias("words")), "mix_sizes"
    )
    total = lots.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    shards = 1 + total // SHARD_WORDS
    lots = lots.withColumn("shard", F.pmod("__deal", F.lit(shards)))

    sizes = lots.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weights("source"))
    targets = stored(source_targets(sizes, share, max_repeats).drop("weight"), "mix_targets")
    same_source = F.col("c.source").eqNullSafe(F.col("t.source"))
    cells = stored(
        lots.groupBy("source", "shard").agg(F.sum("words").alias("stock")).alias("c").join(targets.alias("t"), same_source)
        .select("c.source", "c.shard", "c.stock", "t.source_size", "t.target",
                (F.col("target") * F.col("stock") / F.greatest(F.col("source_size"), F.lit(1))).alias("votes")),
        "mix_cells",
    )
    same_cell = F.col("c.source").eqNullSafe(F.col("q.source")) & (F.col("c.shard") == F.col("q.shard"))
    quota = F.least(F.coalesce(F.col("q.blocks"), F.lit(0)) * BLOCK_WORDS, F.col("stock") * max_repeats)
    quotas = (
        cells.alias("c").join(apportion(cells.select("shard", "source", "votes")).alias("q"), same_cell, "left")
        .select("c.*", quota.alias("quota"))
        .withColumn("passes", F.when(F.col("stock") > 0, F.floor(F.col("quota") / F.col("stock"))).otherwise(0))
        .withColumn("rest", F.col("quota") - F.col("passes") * F.col("stock"))
    )
    quotas = stored(quotas, "mix_quotas")
    so_far = Window.partitionBy("source", "shard").orderBy("__place", "__deal").rowsBetween(Window.unboundedPreceding, 0)
    stops = (
        lots.withColumn("__end", F.sum("words").over(so_far)).alias("c").join(quotas.alias("q"), same_cell)
        .where((F.col("rest") > 0) & (F.col("__end") >= F.col("rest")) & (F.col("__end") - F.col("words") < F.col("rest")))
        .select("c.source", "c.shard", F.col("__place").alias("__stop"), (F.col("rest") - F.col("__end") + F.col("words")).alias("__stop_words"), F.col("words").alias("__stop_size"))
    )
    rules = (
        quotas.alias("c").join(stops.alias("q"), same_cell, "left")
        .select(F.col("c.source").alias("__rule_source"), F.col("c.shard").alias("__rule_shard"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
                F.col("passes").alias("__passes"), "__stop", "__stop_words", "__stop_size")
    )
    here = F.col("__source").eqNullSafe(F.col("__rule_source")) & (F.pmod("__deal", F.lit(shards)) == F.col("__rule_shard"))
    kept = [c for c in docs.columns if c.lower() not in added]
    once_more = F.coalesce((F.col("__place") < F.col("__stop")).cast("long"), F.lit(0))
    part = F.when(F.col("__place") == F.col("__stop"), F.floor(F.col("__size") * F.col("__stop_words") / F.col("__stop_size"))).otherwise(0)
    return (
        sized.join(stored(rules, "mix_rules"), here, "left")
        .select(*[F.col(f"`{c}`") for c in kept], F.col("__size").alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
                F.when(F.col("__size") > 0, F.col("__passes") + once_more).otherwise(0).cast("long").alias("passes"), part.cast("long").alias("part"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
    )


def mix_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, **options) -> DataFrame:
    """The mixed corpus: one row per taken copy, with the columns of ``docs``.

    Texts are never cut: the document at which a source's quota ends is taken once more
    if at least half of it is within the quota. Documents without words are in no
    source's quota and drop out.
    """
    planned = plan_mix(docs.select(F.struct("*").alias("__row"), F.col(id_col).alias("__id"), F.col(text_col).alias("__text"), F.col(source_col).alias("__from")),
                       "__id", "__text", "__from", **options)
    last = ((F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))).cast("int")
    copies = planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("passes").cast("int") + last)))
    return copies.select(*[F.col("__row").getField(c).alias(c) for c in docs.columns])
