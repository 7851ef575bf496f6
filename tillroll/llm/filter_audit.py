"""What each quality filter removes, for every order in which the filters could run.

A text's failed filters decide its fate in every order: the first failed one removes
it.  The orders that begin with the same filters are neighbours in alphabetical order,
so a set of failed filters is removed at one step in whole ranges of orders, found from
the ranks (Lehmer codes) of their beginnings.  Spark counts the texts per set; adding a
count where a range starts and taking it off where it ends, running sums over the
orders give every total at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def word_list(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def quality_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A under 200 words, B over half of them repeated, C over 3 % capitals, D a symbol in it."""
    return {"A": F.size(word_list(text)) < 200,
            "B": 100 * F.size(F.array_distinct(word_list(text))) < 50 * F.size(word_list(text)),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def removal_ranges(failed: int, filters: int) -> list[tuple[int, int, int]]:
    """``step, start, end``: the orders, by rank, in which a text that fails these filters (as bits) goes at each step."""
    ranges = []

    def follow(remaining: list[int], rank: int) -> None:
        orders = factorial(len(remaining) - 1)
        for place, one in enumerate(remaining):
            start = rank + place * orders
            if failed >> one & 1:
                ranges.append((filters - len(remaining), start, start + orders))
            else:
                follow([other for other in remaining if other != one], start)

    if failed:
        follow(list(range(filters)), 0)
    return ranges


def audit_orders(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """All steps of all orders, from the texts of a part counted by failed filters: ``failed, n, good, toxic``."""
    filters, measures = len(names), ["n", "good", "toxic"]
    changes = np.zeros((factorial(filters) + 1, filters, len(measures)), np.int64)
    fails, alone = np.zeros(filters, np.int64), np.zeros(filters, np.int64)
    for failed, *amounts in counts[["failed", *measures]].itertuples(index=False):
        for step, start, end in removal_ranges(failed, filters):
            changes[start, step] += amounts
            changes[end, step] -= amounts
        fails += [amounts[0] * (failed >> one & 1) for one in range(filters)]
        alone += [amounts[0] * (failed == 1 << one) for one in range(filters)]
    removed = changes.cumsum(axis=0)[:-1]
    orders = np.array(list(permutations(range(filters))))
    here = removed[:, :, 0]
    credit = np.bincount(orders.ravel(), here.ravel(), filters).astype(np.int64)
    columns = [counts["n"].sum() - here.cumsum(axis=1), here, fails[orders] - here, alone[orders],
               removed[:, :, 1], removed[:, :, 2], credit[orders]]
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(names[one] for one in order) for order in orders], filters),
        "step": np.tile(np.arange(1, filters + 1), len(orders)),
        **{name: column.ravel() for name, column in zip(COUNTS, columns)}})


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str, id: str, text: str) -> DataFrame:
    """``part, failed, n, good, toxic``: texts by the filters they fail, as bits; the last is to repeat a smaller id's text.

    A text may stand in very many rows, so they are added up by what counts before the
    rows of one text meet: only its smallest id's rows pass the last filter.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(F.col(id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed"),
                        F.sha2(content.cast("binary"), 256).alias("content"))
            .groupBy("id", "part", "failed", "content").agg(F.count("*").alias("n")))
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    alike = (rows.join(marks, F.col("id") == F.col("of"), "left")
             .groupBy("content", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"),
                      F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
                  F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first")))
    smallest = F.min("first.id").over(Window.partitionBy("content"))
    passing = F.col("unnamed") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    both = F.explode(F.array(F.struct(F.lit(0).alias("repeats"), passing.alias("n")),
                             F.struct(F.lit(1 << len(filters)).alias("repeats"), (F.col("n") - passing).alias("n"))))
    return (alike.withColumn("smallest", smallest).select("part", "failed", "good", "toxic", both.alias("split"))
            .groupBy("part", (F.col("failed") + F.col("split.repeats")).alias("failed"))
            .agg(*[F.coalesce(F.sum(F.when(which, F.col("split.n"))), F.lit(0)).alias(name)
                   for name, which in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every order of the filters A to E, step by step, for each part of the corpus:
    ``part, filter_order, step`` and the counts ``kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``.

    E fails a text that a row with a smaller id has too, wherever that row is and whether
    or not it was removed.  A null text is empty and a null part is the empty one.  Rows
    without an id neither fail E nor make others fail.  Of several labels of a document
    any counts.  An empty table has no parts, so no rows.
    """
    filters = quality_filters(F.coalesce(F.col(text), F.lit("")))
    names = "".join(filters) + "E"

    def audit(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        return audit_orders(counts, names).assign(part=key[0])

    schema = ", ".join(["part string, filter_order string, step int", *(f"{name} long" for name in COUNTS)])
    return failure_counts(docs, labels, filters, part, id, text).groupBy("part").applyInPandas(audit, schema)
