"""Mixing sources to target weights by repeating or thinning their documents.

The mix takes ``share`` times all words. Sources split that by weight, but none may take more than
``most`` times its own words; what that leaves over goes to the others by weight again. Each source's
rate is its target over its size. A document is taken floor(rate) times, and once more if the number
drawn from its hash is among those that make up the remaining fraction of the source's words.

Independent draws would leave small sources far from their targets, since one long document can be
most of a source. So the numbers are walked in order, each taken if its documents still fit, and what
is missing in the end is filled by one more if that comes nearer. There are ``NUMBERS`` of them, so
a walk is short however many documents share a number. Documents are taken whole.

A null text has no words and is never taken. Null is a source of its own, the last. Rows that repeat
draw alike. Columns of any name may stand beside text, source and doc_id.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.llm.texts import WORD, documents
from subpulse.sources.storage import stage

NUMBERS = 4096
WEIGHTS = (5, 2, 1)


def n_words(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Size and target of each source of ``sized`` (source, size); weights repeat in order of name.

    With the level L, a source's target is the smaller of L times its weight and its ceiling. Taking
    ceilings in order of ceiling over weight, L is the largest of what is left to share over the
    weight left, before each source. The windows hold one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ceiling = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("weight", weight).withColumn("level", left / weight_left)
    target = F.least(ceiling, F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def number(size: Column, seed: int) -> Column:
    """The number that a document of this size draws."""
    return F.pmod(F.xxhash64("doc_id", size, F.lit(seed)), F.lit(NUMBERS)).cast("int")


def fitting(sizes: Sequence[int], room: float) -> list[bool]:
    """Which of ``sizes``, taken in order as long as they fit, come near to filling ``room``."""
    taken = []
    for size in sizes:
        taken.append(size <= room)
        room -= size if taken[-1] else 0
    left_out = [(size, i) for i, size in enumerate(sizes) if not taken[i]]
    if left_out and min(left_out)[0] - room < room:
        taken[min(left_out)[1]] = True
    return taken


def source_rates(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Size and target of each source of ``sized`` (doc_id, source, size), how often it is taken as a
    whole (``copies``), and for each number whether its documents are taken once more (``drawn``)."""
    drawn = sized.groupBy("source", number(F.col("size"), seed).alias("number")).agg(F.sum("size").alias("size"))
    drawn = stage(drawn, "words-by-number")
    targets = source_targets(drawn, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("copies", F.floor(rate).cast("int")).withColumnRenamed("source", "name")
    room = F.col("target") - F.col("copies") * F.col("source_size")
    numbers = drawn.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("room", room)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        taken = [False] * NUMBERS
        for at, fits in zip(rows["number"], fitting(rows["size"].tolist(), rows["room"].iloc[0])):
            taken[at] = fits
        return rows.iloc[:1][["source", "source_size", "target", "copies"]].assign(drawn=[taken])

    schema = "source string, source_size long, target double, copies int, drawn array<boolean>"
    # Stored, so that Spark knows its size when it chooses how to join the texts.
    return stage(numbers.groupBy("source").applyInPandas(draw, schema), "source-rates")


def with_taken(docs: DataFrame, added: str, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add a struct named ``added`` to the documents: size, source_size, target and times taken."""
    rates = source_rates(docs.select("doc_id", "source", n_words("text").alias("size")), weights, share, most, seed)
    joined = docs.join(rates.select(F.struct("*").alias(added)), F.col("source").eqNullSafe(F.col(f"{added}.source")))
    rate, size = F.col(added), n_words("text")
    times = rate["copies"] + F.element_at(rate["drawn"], number(size, seed) + 1).cast("int")
    return joined.withColumn(added, F.struct(size.alias("size"), rate["source_size"], rate["target"], times.alias("times")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents: a row of ``docs`` for each time that one is taken."""
    added = "mix" + "_" * max(map(len, docs.columns))
    taken = with_taken(docs, added, weights, share, most, seed).where(F.col(added)["size"] > 0)
    return taken.withColumn(added, F.explode(F.array_repeat(F.lit(0), F.col(added)["times"]))).drop(added)


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, with its source's target."""
    taken = with_taken(documents(spark, data_dir).select("doc_id", "source", "text"), "mix")
    return taken.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.times") * F.col("mix.size")).alias("taken"))
