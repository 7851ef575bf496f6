"""Repetition inside a text: stretches of words that repeat with a fixed period.

The suffixes of a text's words are sorted, and the intervals of suffixes that share a
prefix form a tree, which is walked from the deepest interval up.  Each interval keeps
the positions it holds in order, classed by the word to the left.  Two positions of
different classes from different children are a maximal pair: their common prefix grows
neither to the left nor to the right.  A maximal pair no further apart than its prefix is
long is a run, from the first position to the end of the second one's prefix, whose
period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the suffixes in order, and how many words each shares with the next."""
    n, ranks, width = len(words), [words], 1
    while True:
        # the rank by twice the width follows from the ranks of both halves
        key = ranks[-1] * (n + 1)
        key[:-width] += ranks[-1][width:] + 1
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if steps[-1] == n - 1:
            break
        ranks.append(np.empty(n, np.int64))
        ranks[-1][order] = steps
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        ended = np.append(rank, -1)
        same = np.where(ended[a] == ended[b], width, 0)
        a, b, width = a + same, b + same, width // 2
    return order, b - order[1:]


def join(held: list[int], more: list[int], depth: int, left: list[int], runs: dict[tuple[int, int], int], least: int) -> list[int]:
    """Join the positions of two children of an interval that shares ``depth`` words, noting the runs they form.

    The two starts of a run's first period are neighbours: anything between them
    would make the period shorter.  So each position meets its neighbours only, and
    as the smaller list joins the larger, a position moves few times.
    """
    if len(held) < len(more):
        held, more = more, held
    for start in more:
        at = bisect_left(held, start)
        for first, second in ([(held[at - 1], start)] if at else []) + ([(start, held[at])] if at < len(held) else []):
            period = second - first
            if period <= depth and period + depth >= least and left[first] != left[second]:
                run = first, period + depth
                runs[run] = min(period, runs.get(run, period))  # three periods are also one of thrice the length
    for start in more:
        insort(held, start)
    return held


def periodic_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of ``least`` words and two periods at least, in order."""
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    order, shared = sorted_suffixes(np.array(ids, np.int64))
    # A run's pair shares its length less a period, so half the least length or more.
    deep = np.flatnonzero(shared >= (least + 1) // 2)
    if not len(deep):
        return []
    left, runs = [-1, *ids[:-1]], {}
    for stretch in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        open_intervals: list[tuple[int, list[int]]] = []
        depths = [*shared[stretch].tolist(), 0]
        for start, depth in zip(order[stretch[0]:stretch[-1] + 2].tolist(), depths):
            positions = [start]
            while open_intervals and open_intervals[-1][0] >= depth:
                above, held = open_intervals.pop()
                positions = join(held, positions, above, left, runs, least)
            open_intervals.append((depth, positions))
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without the repeats: of each run only the first period stays."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def repetition(text: Column, least: int = LEAST_WORDS) -> Column:
    """``runs`` (of ``start, length, period``, in order) and the ``collapsed`` text of each text."""
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for content in texts:
                words = (content or "").encode().split()
                runs = periodic_runs(words, least)
                found.append(([dict(zip(("start", "length", "period"), run)) for run in runs], collapse(words, runs)))
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    return of(text)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, runs, collapsed``: the runs of every text, and the text with each cut to one period.

    One row per input row.  Words are divided by ASCII white space; a null text, an
    empty one and one shorter than ``least`` words have no runs.  Words of the
    collapsed text are joined by one space.
    """
    found = docs.select(F.col(id), repetition(F.col(text), least).alias("found"))
    return found.select(id, "found.runs", "found.collapsed")


def run_report(docs: DataFrame, id: str = "doc_id", **settings) -> DataFrame:
    """The longest run of every text (the first of equal ones), with digests of all runs and of the collapsed text."""
    found = find_runs(docs, id=id, **settings)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        id, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
