"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target in words from the sources' weights.  Every document
first enters as many whole times as its source's target allows.  The remaining
fraction is the inclusion probability of one copy more for a document of the
source's mean length.  Shorter documents have higher odds, up to twice as high,
and longer ones lower odds, so that a few long documents don't make up what is
left of a target.  Documents are ranked by the odds of a random number over
their inclusion odds, and the lowest ranks are taken until the target is met.

The cut in this order is found from histograms of the ranks, not by sorting a
source, so a source that holds most of the corpus is no bottleneck.  What each
document does then follows from its own rank and one row about its source.
The random numbers are hashes of the document, so runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
#: Ranks are whole numbers below 2**48, cut into digits of this many bits to find the place where a target is met.
_DIGIT_BITS = 12
_RANK_BITS = 48


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Per source its size and target in words.

    Sources in code-point order (null last) take the weights in turn and split
    `share` of all words by them.  No target exceeds `max_copies` times the
    source; what is above is split again among the others.  The split settles
    at one level of words per weight, found by going through the sources from
    the first to fill up.  These windows see one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    from_fullest = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
        .withColumn("turn", (F.row_number().over(in_order) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("turn") + 1).cast("int")))
        .withColumn("capacity", F.col("source_size") * float(max_copies))
        .withColumn("full_at", F.col("capacity") / F.col("weight"))
    )
    before = from_fullest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = from_fullest.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", "mean_size", F.least("capacity", F.coalesce(F.col("weight") * F.col("level"), "capacity")).alias("target"))
    )


def inclusion_odds_factor(size: Column, mean_size: Column) -> Column:
    """What a document's length does to its inclusion odds: 1 at the source's mean, at most 2, falling towards 0."""
    return F.coalesce(F.try_divide(2 * mean_size, mean_size + size), F.lit(1.0))


def _rank(random: Column) -> Column:
    """Random odds over inclusion odds, brought from 0..infinity to a whole number below 2**48."""
    out = random * (1 - F.col("chance"))
    into = (1 - random) * F.col("chance") * inclusion_odds_factor(F.col("size"), F.col("mean_size"))
    return F.least((out / (out + into) * float(2**_RANK_BITS)).cast("long"), F.lit(2**_RANK_BITS - 1))


def _cuts(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the highest rank whose document is still taken, and the words then missing.

    Each step adds up words per digit of the rank within the digits found so
    far and goes down where the running sum passes the missing words.  After
    all steps only documents of equal rank are left together.
    """
    found = targets.select("source", F.col("missing"), F.lit(0).cast("long").alias("prefix"))
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        inside = ranked.withColumnRenamed("source", "of").join(
            found, F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("rank", shift + _DIGIT_BITS) == F.col("prefix"))
        )
        digits = inside.groupBy("source", "prefix", "missing", F.shiftright("rank", shift).alias("digit")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("digit")
        # The first digit at which the running sum exceeds what is missing; sources that end before are left out.
        found = stored(
            digits.withColumn("sum", F.sum("words").over(running))
            .where(F.col("sum") > F.col("missing"))
            .groupBy("source", "missing")
            .agg(F.min_by(F.struct("digit", "words", "sum"), "digit").alias("at"))
            .select("source", (F.col("missing") - (F.col("at.sum") - F.col("at.words"))).alias("missing"), F.col("at.digit").alias("prefix")),
            "mixing-cuts",
        )
    return found.select("source", F.col("prefix").alias("cut"), F.col("missing").alias("gap"))


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Adds the mix to the documents: columns doc (a struct of all columns), size, source_size, target, copies, taken.

    `copies` says how often the document enters the mix and `taken` is that
    many times its size in words.  After the last document that fits whole,
    the one whose size comes closest to the words still missing is added.
    Null sources form one source, documents without words enter the mix as
    their odds say, rows that repeat a document share its fate, and empty
    input gives an empty plan.
    """
    def measured(more: list[Column]) -> DataFrame:
        key = F.xxhash64("doc_id", "text", F.lit(seed))
        return docs.select(*more, "source", word_count(F.col("text")).alias("size"), key.alias("key"))

    sizes = stored(measured([]), "mixing-sizes")
    rates = (
        source_targets(sizes, weights, share, max_copies)
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("whole", F.floor("rate"))
        .withColumn("chance", F.col("rate") - F.col("whole"))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    rates = stored(rates, "mixing-rates")
    random = (F.shiftrightunsigned("key", 12) + F.lit(0.5)) / float(2**52)

    def with_rates(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "of")
        return rows.join(table, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    partly = rates.where("chance > 0").select("source", "chance", "mean_size", "missing")
    ranked = with_rates(sizes, partly).where("chance > 0").select("source", "size", _rank(random).alias("rank"))
    ranked = stored(ranked, "mixing-ranks")
    cuts = _cuts(ranked, partly)
    # The document beyond the cut that fills the gap best, if it brings the source closer to its target.
    off = F.abs(F.col("size") - F.col("gap"))
    fill = (
        with_rates(ranked, cuts).where((F.col("rank") >= F.col("cut")) & (off < F.col("gap")))
        .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank")).alias("best"))
        .select("source", F.col("best.rank").alias("extra"))
    )
    rates = stored(with_rates(with_rates(rates, cuts), fill), "mixing-sources")

    rank = _rank(random)
    taken_again = (F.col("chance") > 0) & (F.col("cut").isNull() | (rank < F.col("cut")) | F.coalesce(rank == F.col("extra"), F.lit(False)))
    planned = with_rates(measured([F.struct("*").alias("doc")]), rates)
    copies = F.col("whole") + F.when(taken_again, 1).otherwise(0)
    return planned.select("doc", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the plan says, with the columns of `docs`."""
    plan = mixing_plan(docs, **options).where("copies > 0")
    return plan.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes and what its source aims at."""
    plan = mixing_plan(read_corpus(spark, data_dir, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")
