"""Near-duplicate texts: fingerprints that differ in few bits, found by a pigeonhole index.

The 64 bits are dealt to parts, correlated bits together.  If two fingerprints differ
in at most ``distance`` bits, then for thresholds that add up to ``distance`` - parts + 1
they differ in at most the threshold in some part.  The thresholds are the ones with the
least estimated work.  Fingerprints that meet in a part are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import component_roots
from tillroll.llm.fingerprints import fingerprint
from tillroll.session import shared_root

#: Fingerprints under one key that a task compares with each other; more are linked through their midpoints.
COMPARED_AT_ONCE = 2_000
_PLACES = np.arange(64, dtype=np.uint64)


def bit_sums(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = (batch["fp"].to_numpy(np.int64).view(np.uint64)[:, None] >> _PLACES & np.uint64(1)).astype(np.float64)
            total += bits.T @ bits
        used = np.flatnonzero(total)
        yield pd.DataFrame({"pair": used, "n": total.ravel()[used]})

    both = np.zeros(64 * 64)
    for row in prints.mapInPandas(sums, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        both[row["pair"]] = row["n"]
    return prints.count(), both.reshape(64, 64)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equal parts, each filled with the bits most correlated with those it has."""
    share = both / max(n, 1)
    spread = np.sqrt(np.maximum(np.diag(share) * (1 - np.diag(share)), 1e-12))
    related = np.abs(share - np.outer(np.diag(share), np.diag(share))) / np.outer(spread, spread)
    free, dealt = list(range(64)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (64 * (part + 1)) // parts - (64 * part) // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        dealt.append(group)
    return dealt


def pairs_within(n: int, ones: np.ndarray, most: int) -> np.ndarray:
    """Estimated pairs that differ in at most 0, 1, ... ``most`` of the bits with these shares of ones."""
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for differ in 2 * ones * (1 - ones):
        chance = chance * (1 - differ) + np.r_[0.0, chance[:-1]] * differ
    return np.cumsum(chance) * n * (n - 1) / 2


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds (-1: not looked at), by dynamic programming on
    the estimated candidates and the keys each threshold needs."""
    ones, best = np.diag(both) / max(n, 1), (np.inf, [])
    for count in range(1, distance + 3):
        parts = correlated_parts(n, both, count)
        plans = {0: (0.0, [])}  # thresholds + 1, added up -> least work, thresholds
        for bits in parts:
            pairs, longer = pairs_within(n, ones[bits], distance), {}
            for spent, (work, chosen) in plans.items():
                for t in range(-1, distance - spent + 1):
                    more = work + (pairs[t] + n * comb(len(bits), t) if t >= 0 else 0)
                    if more < longer.get(spent + t + 1, (np.inf,))[0]:
                        longer[spent + t + 1] = (more, [*chosen, t])
            plans = longer
        work, chosen = plans[distance + 1]
        if work < best[0]:
            best = (work, list(zip(parts, chosen)))
    return [(bits, t) for bits, t in best[1] if t >= 0]


def part_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bits to compare exactly: a part without any ``threshold`` of its bits."""
    masks = [sum(1 << b for b in set(bits) - set(left_out)) for bits, t in plan for left_out in combinations(bits, t)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of fingerprints within ``distance`` connect, one for each found."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(at ^ left) <= distance
            links += [(int(at), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def _midpoints(prints: np.ndarray, distance: int) -> pd.DataFrame:
    """Everything within half the distance of each fingerprint."""
    flips = [sum(1 << b for b in bits) for k in range(distance // 2 + 1) for bits in combinations(range(64), k)]
    around = prints[:, None] ^ np.array(flips, np.uint64).view(np.int64)
    return pd.DataFrame({"a": np.repeat(prints, len(flips)), "b": around.ravel(), "midpoint": True})


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints ``fp`` within ``distance`` bits.

    Under a key with very many fingerprints (variants of one text), these aren't
    compared pair by pair: two within the distance share a midpoint, and a midpoint
    has a few dozen neighbours at most, however many variants there are.  Midpoints
    need an even distance.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be an even number of bits")
    masks = part_masks(plan_parts(*bit_sums(prints), distance))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(masks)])).alias("k")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, current, crowded, links = [], None, False, []
        for batch in batches:
            mask, key, prints = batch["mask"].to_numpy(), batch["key"].to_numpy(), batch["fp"].to_numpy()
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(prints)]):
                if (mask[start], key[start]) != current:
                    if len(held) > 1:
                        links += spanning_links(np.array(held), distance)
                    held, current, crowded = [], (mask[start], key[start]), False
                held += prints[start:end].tolist()
                if crowded or len(held) > COMPARED_AT_ONCE:
                    crowded = True
                    for i in range(0, len(held), 1_000):
                        yield _midpoints(np.array(held[i:i + 1_000]), distance)
                    held = []
            yield pd.DataFrame(links, columns=["a", "b"]).assign(midpoint=False)
            links = []
        if len(held) > 1:
            yield pd.DataFrame(spanning_links(np.array(held), distance), columns=["a", "b"]).assign(midpoint=False)

    met = (prints.select("fp", keys).select("k.mask", "k.key", "fp").repartition("mask", "key").sortWithinPartitions("mask", "key")
           .mapInPandas(compare, "a long, b long, midpoint boolean").checkpoint())
    nearest = met.filter("midpoint").groupBy("b").agg(F.collect_set("a").alias("around")).filter(F.size("around") > 1)
    pairs = nearest.select(F.explode("around").alias("a"), F.array_min("around").alias("b")).filter("a > b")
    return met.filter("NOT midpoint").select("a", "b").union(pairs).distinct()


def with_roots(prints: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints ``fp``, each with its ``least`` and the ``root`` of its group."""
    roots = component_roots(near_links(prints.select("fp"), distance))
    return prints.join(roots, F.col("fp") == F.col("a"), "left").select("fp", "least", F.coalesce("b", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fp, component_id``: fingerprint, and the smallest id that chains of near duplicates reach.

    One row per input row.  Texts without words have fingerprint 0 and are linked like
    any other.  Equal fingerprints are one node, so thousands of copies cost as much as
    one.  Repeated ids stay separate rows; a null id is never the smallest unless no
    document of the component has one.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    nodes = with_roots(rows.groupBy("fp").agg(F.min("id").alias("least")), distance)
    classes = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = nodes.select(F.col("fp").alias("of"), "root").join(classes, "root").select("of", "component_id")
    return rows.join(named, F.col("fp") == F.col("of")).select(F.col("id").alias(id), "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one kept of each group of near duplicates, columns as before.

    The one with the smallest id stays, one without an id only if none has any; of
    several with that id, the one whose text hashes lowest.  Unlike texts all stay,
    even if they have the same id.
    """
    shared_root(docs.sparkSession)
    order = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.xxhash64(text).alias("hash"))
    rows = docs.select(order.alias("order"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    nodes = with_roots(rows.groupBy("fp").agg(F.min("order").alias("least")), distance)
    kept = nodes.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.id").alias("_id"), F.col("least.hash").alias("_hash"))
    # Rows with the same id and text are in one group, so one of them is enough.
    first = F.row_number().over(Window.partitionBy("id", "hash").orderBy("hash"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("hash"))
    return (packed.join(kept, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left_semi")
            .withColumn("first", first).filter("first = 1").select("row.*"))
