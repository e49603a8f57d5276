"""Mixing sources of text towards target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import WORD, free_name, read_table, saved
from keyflow.operators.joins import broadcast_if_small
from keyflow.session import fresh_location

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
#: Ranks are counted in this many steps per source.
STEPS = 1 << 16


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to a table with one row per ``origin`` and its ``source_size``.

    The sources in code-point order, the null source (an empty ``origin``) last, take the
    ``weights`` in turn and divide ``share`` times all words in proportion. No target
    exceeds ``most`` times its source; what a source can't take goes to the others by
    weight. Sorted by the level at which they fill up, full sources come first, so running
    sums over this small table give the level of the rest.
    """
    order = Window.orderBy(F.col("origin") == "", "origin")
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "origin")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    wanted = share * F.sum("source_size").over(everything)
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("level", (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onwards))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("origin", "source_size", "target")
    )


def _step(key: Column, size: Column, missing: Column) -> Column:
    """The Pareto rank, random odds over inclusion odds, on a scale of ``STEPS``.

    Inclusion odds follow the logarithm of size. Documents larger than the ``missing`` words
    have steps of their own after all others, so they don't weigh on the sums of the rest.
    """
    uniform = (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)
    rank = uniform / (1 - uniform) / F.log1p(size)
    return F.floor(rank / (1 + rank) * (STEPS - 1)).cast("int") + F.when(size > missing, STEPS).otherwise(0)


def _taken(steps: Column, missing: Column) -> Column:
    """The steps to take, as an array of runs ``first`` to ``last``.

    ``steps`` are structs of ``step`` and ``words`` in order. Each is taken if its words still
    fit into the ``missing`` ones, and left otherwise. At the end the smallest step left is
    taken too if that brings the total nearer.
    """
    run = lambda first, last: F.array(F.struct(first.alias("first"), last.alias("last")))
    none = F.lit(-1)
    state = lambda *values: F.struct(*(v.alias(n) for n, v in zip(("free", "first", "last", "runs", "least", "spare"), values, strict=True)))
    start = state(missing, none, none, F.array().cast("array<struct<first:int,last:int>>"), F.lit(float("inf")), none)
    closed = lambda acc: F.when(acc["first"] < 0, acc["runs"]).otherwise(F.concat(acc["runs"], run(acc["first"], acc["last"])))

    def turn(acc: Column, s: Column) -> Column:
        smaller = s["words"] < acc["least"]
        return F.when(
            s["words"] <= acc["free"],
            state(acc["free"] - s["words"], F.when(acc["first"] < 0, s["step"]).otherwise(acc["first"]), s["step"], acc["runs"], acc["least"], acc["spare"]),
        ).otherwise(state(acc["free"], none, none, closed(acc), F.when(smaller, s["words"].cast("double")).otherwise(acc["least"]),
                          F.when(smaller, s["step"]).otherwise(acc["spare"])))

    return F.aggregate(steps, start, turn, lambda acc: F.when(
        acc["least"] < 2 * acc["free"], F.concat(closed(acc), run(acc["spare"], acc["spare"]))).otherwise(closed(acc)))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MAX_COPIES,
    seed: int = 42,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target``, ``copies``.

    A document's size is its number of words. Every document of a source gets as many whole
    copies as its target holds of the source. What is then missing is filled by Pareto order
    sampling: documents are ranked by random odds divided by their inclusion odds, which
    grow with the logarithm of their size, and taken in that order if they still fit into the
    missing number of words; those that don't are passed over. What fits is found from sums
    per step of rank, so a large source is never sorted or gathered; documents in the same
    step are taken or left together.

    The draw depends on ``seed``, id and text only, so reruns agree. Repeated rows share
    their fate. Null texts have size 0; null sources form a source of their own. An empty
    table gives an empty result. All columns of ``docs`` stay; ``into`` must be a new name.
    """
    spark = docs.sparkSession
    own_size, own_origin, own_plan = (free_name(docs, n) for n in ("_size", "_origin", "_plan"))
    origin = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sizes_at, targets_at = fresh_location(spark, "sizes"), fresh_location(spark, "targets")
    docs.select(origin.alias("origin"), size.alias("size"), key.alias("key")).write.parquet(sizes_at)
    sizes = spark.read.parquet(sizes_at)

    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    source_targets(sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights, share, most).select(
        "*", F.floor(factor).alias("whole"), (F.col("target") - F.floor(factor) * F.col("source_size")).alias("missing")).write.parquet(targets_at)
    targets, _ = broadcast_if_small(spark.read.parquet(targets_at), 100_000)

    taken = (
        sizes.join(targets, "origin").where("size > 0 and missing > 0").withColumn("step", _step(F.col("key"), F.col("size"), F.col("missing")))
        .groupBy("origin", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        .groupBy("origin").agg(F.array_sort(F.collect_list(F.struct("step", "words"))).alias("steps"), F.first("missing").alias("missing"))
        .select("origin", _taken(F.col("steps"), F.col("missing")).alias("runs"))
    )
    plan = targets.join(taken, "origin", "left").select(
        F.col("origin").alias(own_origin), F.struct("source_size", "target", "whole", "missing", "runs").alias(own_plan))
    plan, _ = broadcast_if_small(saved(plan, "mix-plan"), 100_000)
    step = _step(key, F.col(own_size), F.col(own_plan)["missing"])
    extra = F.coalesce((F.col(own_size) > 0) & F.exists(F.col(own_plan)["runs"], lambda r: step.between(r["first"], r["last"])), F.lit(False))
    return (
        docs.withColumn(own_size, size).join(plan, origin == F.col(own_origin))
        .withColumn(into, F.struct(F.col(own_size).alias("size"), F.col(own_plan)["source_size"].alias("source_size"), F.col(own_plan)["target"].alias("target"), (F.col(own_plan)["whole"] + extra.cast("int")).alias("copies")))
        .drop(own_size, own_origin, own_plan)
    )


def source_mix_query(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
