"""Mix sources of documents so that each supplies a target number of words.

Rates come from entropy balancing: of all document rates up to the most copies that
give the words asked for, take the ones nearest to "every document once" in relative
entropy.  They are exponential in the document's size up to that limit, so long
documents make up most of the difference.  The exponents, one per source, are where the
dual problem has its optimum; Newton steps find it, each from sums that Spark takes over
the histograms of sizes.  Rates are then rounded to whole copies, source by source, from
the same histogram.  Its length grows with the square root of the source's words at
most, so no source is ever gathered whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root

MOST_COPIES = 2
#: Documents of one source and size are numbered in so many separate groups, so that copies of one text don't meet in one task.
SPREAD = 32
#: Words a source's rates may miss of its target, as a share, before they are rounded; and most steps to get there.
TOLERANCE, STEPS = 1e-7, 60


def word_count(text: Column) -> Column:
    """Words are runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Word target of each source: ``source, source_size, target``.

    ``sizes`` has a row per ``source`` with its ``source_size``.  Sources in code-point
    order (null last) take ``weights`` in turn and divide ``share`` of all words; none
    gets more than ``MOST_COPIES`` times its own words, and what it cannot take is
    divided again among the others by weight.  With sources ordered by capacity per
    unit of weight, the full ones form a prefix, so running sums find the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    fullest = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", turn).withColumn("room", F.lit(float(MOST_COPIES)) * F.col("source_size"))
            .withColumn("level", level)
            # the first source that its share doesn't fill sets the level for all after it
            .withColumn("place", F.row_number().over(fullest))
            .withColumn("level", F.min(F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct("place", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("level").isNull(), F.col("room"))
                    .otherwise(F.least("room", F.col("level") * F.col("weight"))).alias("target")))


def balanced_exponents(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, exponent`` such that rates exp(exponent * size), ``MOST_COPIES`` at most, give each source its ``target``.

    ``cells`` counts the documents ``n`` of each ``source`` and ``size``.  The dual's
    gradient is the words still missing and its curvature their change with the
    exponent.  A step that leaves the range known to hold the optimum, as the limit on
    copies can cause, goes to the range's middle instead.  Every step is checkpointed,
    so a lost executor repeats one at most.  A source without words has no exponent.
    """
    shared_root(cells.sparkSession)
    cells = cells.filter("size > 0").checkpoint()
    full = F.log(F.lit(float(MOST_COPIES))) / F.min("size")  # every document with words is taken as often as may be
    ranges = cells.groupBy(F.col("source").alias("of")).agg((F.lit(-700.0) / F.min("size")).alias("low"), full.alias("high"),
                                                             F.sum(F.col("n") * F.col("size")).alias("held"))
    same = F.col("source").eqNullSafe(F.col("of"))
    state = targets.join(ranges, same).select(
        F.col("of"), "target", "low", "high",
        F.when(F.col("target") < MOST_COPIES * F.col("held") * (1 - TOLERANCE), 0.0).otherwise(F.col("high")).alias("exponent")).checkpoint()
    rate = F.least(F.exp(F.col("exponent") * F.col("size")), F.lit(float(MOST_COPIES)))
    words = F.col("n") * F.col("size") * rate
    for _ in range(STEPS):
        sums = cells.join(state, same).groupBy("of", "target", "low", "high", "exponent").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)).alias("curvature"))
        missing = F.col("target") - F.col("words")
        sums = sums.withColumns({"low": F.when(missing > 0, F.col("exponent")).otherwise(F.col("low")),
                                 "high": F.when(missing > 0, F.col("high")).otherwise(F.col("exponent")),
                                 "newton": F.col("exponent") + F.try_divide(missing, F.col("curvature")),
                                 "done": F.abs(missing) <= TOLERANCE * F.col("target")})
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        step = (F.when(F.col("done"), F.col("exponent")).when(inside, F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2))
        state = sums.select("of", "target", "low", "high", step.alias("exponent"), "done").checkpoint()
        if state.filter("NOT done").isEmpty():
            break
    return state.select(F.col("of").alias("source"), "exponent")


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Copies of each histogram cell, largest documents first, each cell making up
    for what the cells before it took too much or too little."""
    taken, owed = np.zeros(len(size), np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        owed += rate[i] * count[i] * size[i]
        if size[i]:
            taken[i] = min(max(round(owed / size[i]), 0), MOST_COPIES * count[i])
            owed -= float(taken[i] * size[i])
        else:
            taken[i] = min(round(rate[i] * count[i]), MOST_COPIES * count[i])
    return taken


def _allocate(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["size", "part"], ignore_index=True)
    size, count = cells["size"].to_numpy(float), cells["n"].to_numpy()
    exponent = float(cells["exponent"].iloc[0])
    rates = np.zeros(len(size)) if np.isnan(exponent) else np.exp(np.minimum(exponent * size, np.log(MOST_COPIES)))
    cells["k"] = whole_copies(size, count, rates)
    return cells[["source", "size", "part", "n", "k", "source_size", "target"]].set_axis(
        ["of", "cell", "in_part", "n", "k", "source_size", "target"], axis=1)


def with_copies(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                id: str = "doc_id", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``row`` (the input's columns, packed),
    ``size, source_size, target`` and ``copies`` (0 to 2).

    Documents of equal source and size are interchangeable; which of them are taken
    more often follows a hash of the id, so a rerun decides alike.  A null source is
    a source of its own, each of several repeated rows is a document, and an empty
    table gives an empty result.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("source"),
                       size.alias("size"), F.xxhash64(F.col(id)).alias("order"))
    rows = rows.withColumn("part", F.pmod("order", F.lit(SPREAD)).cast("int"))
    cells = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share).checkpoint()
    exponents = balanced_exponents(cells.groupBy("source", "size").agg(F.sum("n").alias("n")), targets)
    known = (targets.withColumnRenamed("source", "of").join(exponents, F.col("of").eqNullSafe(F.col("source")), "left").drop("source"))
    plan = (cells.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source")
            .applyInPandas(_allocate, "of string, cell long, in_part int, n long, k long, source_size long, target double"))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order")))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("cell")) & (F.col("part") == F.col("in_part"))
    extra = (F.col("place") <= F.col("k") % F.col("n")).cast("long")
    return numbered.join(plan, same).select("row", "size", "source_size", "target",
                                            (F.floor(F.col("k") / F.col("n")) + extra).alias("copies"))


def mix_report(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """Words each document gives to the mix: ``id, size, source_size, target, taken``.  A null text has size 0."""
    sized = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("words"))
    return with_copies(sized, F.col("words"), id="id", source="source", **settings).select(
        F.col("row.id").alias(id), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns as before."""
    taken = with_copies(docs, word_count(F.col(text)), **settings).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
