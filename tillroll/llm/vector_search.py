"""Exact nearest vectors by inner product, one dimension at a time.

Queries and candidates meet in blocks of bounded size.  Within a block pair each
dimension of the candidates is a posting list; a query scatters its weight times
those postings into a dense array of scores, and only the best k are kept to be
merged with those of the other blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Rows that meet in one task.  Each candidate is sent once per block of queries.
QUERY_BLOCK, CANDIDATE_BLOCK = 16_000, 8_000


def scaled(vector: Column) -> Column:
    """Each component as floor(1024 * x); null for a vector that is null, or holds a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x.cast("double")), F.lit(False))),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _postings(vectors: pd.Series, width: int) -> np.ndarray:
    """Dimension by row; shorter vectors count as padded with zeros."""
    table = np.zeros((width, len(vectors)), np.int64)
    for row, vector in enumerate(vectors):
        table[:len(vector), row] = vector
    return table


def _best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    best = []
    if len(queries) and len(candidates):
        width = max(map(len, [*queries["vector"], *candidates["vector"]]))
        postings, ids = _postings(candidates["vector"], width), candidates["id"].to_numpy()
        for query, weights in zip(queries["id"], queries["vector"]):
            scores = np.zeros(len(ids), np.int64)
            for dimension in np.flatnonzero(weights):
                scores += weights[dimension] * postings[dimension]
            others = np.flatnonzero(ids != query)
            if len(others) > k:  # everything that ties with the k-th best stays for now
                bar = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] >= bar]
                others = others[np.lexsort((ids[others], -scores[others]))[:k]]
            best.append(pd.DataFrame({"query_id": query, "vec_id": ids[others], "score": scores[others],
                                      "n": candidates["n"].to_numpy()[others]}))
    return pd.concat(best) if best else pd.DataFrame(columns=["query_id", "vec_id", "score", "n"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows:
    ``query_id, rank, vec_id, score``, ties to the smaller id.

    Vectors that are null or hold null or non-finite components take no part, nor do
    rows without an id.  Repeated rows are compared once and listed as often as they
    occur; a repeated query is answered once, and its own id is never its neighbour.
    """
    usable = (vectors.select(F.col(id).alias("id"), scaled(F.col(vector)).alias("vector"), is_query.alias("is_query"))
              .dropna(subset=["id", "vector"]).groupBy("id", "vector", "is_query").agg(F.count("*").alias("n")))
    queries = usable.filter("is_query").select("id", "vector")
    counts = usable.agg(F.count("*").alias("all"), F.count(F.when(F.col("is_query"), 1)).alias("queries")).first()
    down, across = -(-counts["queries"] // QUERY_BLOCK) or 1, -(-counts["all"] // CANDIDATE_BLOCK) or 1
    block = lambda blocks: F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("*", block(down).alias("q"), every(across).alias("c"))
    right = usable.select("id", "vector", "n", block(across).alias("c"), every(down).alias("q"))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: _best_of_block(a, b, k), "query_id long, vec_id long, score long, n long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    copies = F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k)).cast("int")))
    return (found.select("query_id", "vec_id", "score", copies).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
