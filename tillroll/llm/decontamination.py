"""Find benchmark passages in training texts with an FM-index per shard.

A shard is a batch of texts as Spark hands it to a task.  Its words become numbers
and its index answers where a phrase occurs by backward search, in steps that depend
on the phrase's length only.  Words of no phrase can't be part of an occurrence, so
the index holds just the runs of phrase words long enough for one; no text is skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import computed_once

#: Bytes of words: digits, letters (A-Z lower-cased) and whatever isn't ASCII; all others part words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))
#: One text position in so many has its place stored; the others walk to the next stored one.
SAMPLING = 8
#: Characters of benchmark text searched in one pass over the corpus.
BLOCK_CHARS = 8_000_000
#: Windows that start in one passage of a long benchmark item.
PASSAGE_WORDS = 10_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; zeros separate runs and sort by position."""
    n = len(symbols)
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
    width = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-width or None] = rank[width:] + 1
        key = rank * (rank.max() + 2) + ahead
        order = np.argsort(key, kind="stable")
        fresh = np.empty(n, np.int64)
        fresh[order] = np.cumsum(np.r_[False, key[order][1:] != key[order][:-1]])
        if fresh[order[-1]] == n - 1:
            return order
        rank, width = fresh, width * 2


class WaveletRanks:
    """How often a symbol occurs before a position, one bit plane at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.r_[0, np.cumsum(ones)]
            self.planes.append((bit, before, len(symbols) - before[-1]))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.planes:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FmIndex:
    """Backward search over numbers from 1; zeros part runs that no phrase crosses."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix, circular
        self.ranks = WaveletRanks(self.last, int(symbols.max()).bit_length() or 1)
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols))]
        stored = (order % SAMPLING == 0) | (self.last == 0)  # a walk ends before it would leave its run
        self.stored, self.stored_before, self.places = stored, np.r_[0, np.cumsum(stored)], order[stored]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every row of ``phrases``: its row, and its place in the symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        rows = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[rows]
            known = symbol < len(self.smaller) - 1
            rows, symbol, low, high = rows[known], symbol[known], low[known], high[known]
            low = self.smaller[symbol] + self.ranks.rank(symbol, low)
            high = self.smaller[symbol] + self.ranks.rank(symbol, high)
            there = low < high
            rows, low, high = rows[there], low[there], high[there]
        times = high - low
        entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place, steps = np.empty(len(entry), np.int64), 0
        walking = np.arange(len(entry))
        while len(walking):
            done = self.stored[entry]
            place[walking[done]] = self.places[self.stored_before[entry[done]]] + steps
            walking, entry = walking[~done], entry[~done]
            symbol = self.last[entry]
            entry = self.smaller[symbol] + self.ranks.rank(symbol, entry)
            steps += 1
        return np.repeat(rows, times), place


class Phrases:
    """The distinct windows of benchmark items, grouped by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                owners[length][tuple(words[i:i + length])].add(item)
        self.groups = [(length, np.array(list(windows)), list(windows.values())) for length, windows in owners.items()]

    def search(self, texts: pd.Series) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the merged spans of words hit, and the items found."""
        coded = []
        for text in texts:
            words = words_of(text)
            coded.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
        starts = np.cumsum([0, *(len(c) + 1 for c in coded)])
        shard = np.zeros(starts[-1] + 1, np.int64)
        for start, codes in zip(starts, coded):
            shard[start + 1:start + 1 + len(codes)] = codes  # a zero stands before each text
        edges = np.zeros(len(shard) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for length, windows, owners in self.groups:
            useful = np.zeros(len(self.numbers) + 1, bool)
            useful[windows] = True
            inside = useful[shard]
            change = np.flatnonzero(np.diff(np.r_[False, inside, False]))
            first, end = change[::2], change[1::2]
            long = end - first >= length
            first, end = first[long], end[long]
            if not len(first):
                continue
            sizes = end - first + 1  # a zero after each run
            kept = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            runs = shard[kept]
            runs[np.cumsum(sizes) - 1] = 0
            row, place = FmIndex(np.r_[0, runs]).find(windows)
            place = kept[place - 1]
            np.add.at(edges, place, 1)
            np.add.at(edges, place + length, -1)
            for text, r in set(zip((np.searchsorted(starts, place, "right") - 1).tolist(), row.tolist())):
                found[text] |= owners[r]
        hit = np.cumsum(edges) > 0
        change = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for text, (a, b) in zip(np.searchsorted(starts, change[:, 0], "right") - 1, change.tolist()):
            spans[int(text)].append((a - int(starts[text]) - 1, b - int(starts[text]) - 1))
        return ((len(codes), spans[i], found[i]) for i, codes in enumerate(coded))


def _passages(benchmark: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """``item, text``: each item's words, long ones in passages that share ``window - 1`` words, so no window is cut."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)), F.lit(PASSAGE_WORDS)))
    return (benchmark.select(F.col(item).cast("string").alias("item"), words.alias("words")).filter(F.size("words") > 0)
            .select("item", "words", starts.alias("start"))
            .select("item", F.array_join(F.slice("words", F.col("start"), F.lit(PASSAGE_WORDS + window - 1)), " ").alias("text"))
            .distinct())


def _blocks(passages: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The passages in blocks of about ``BLOCK_CHARS`` characters, each small enough to travel with the job."""
    passages = computed_once(passages)
    chars = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    for block in range(blocks):
        part = passages.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(r["item"], r["text"]) for r in part.toLocalIterator()]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


LEAKS = "n_words long, spans array<struct<first:long,end:long>>, items array<string>"


def _searcher(phrases: Broadcast):
    """A column function that adds what a block of the benchmark finds to what the blocks before it found."""
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            for (n, spans, names), old, old_names in zip(phrases.value.search(texts), before["spans"], before["items"]):
                if old is not None:
                    spans, names = merge_spans([*spans, *((s["first"], s["end"]) for s in old)]), names | set(old_names)
                rows.append((n, spans, sorted(x for x in names if x is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
               item: str = "item_id", item_text: str = "text", into: str = "leaks") -> DataFrame:
    """The documents with a column ``into``: number of words, spans of words inside
    benchmark windows (merged, end exclusive) and the items they come from.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Null and wordless texts have no words and no spans; a null item id counts as no
    item, but its text is searched.  An empty benchmark finds nothing.

    A benchmark of several blocks is searched block by block: what one finds is stored
    before the next is sent out, so only one is in memory at a time.
    """
    found = docs.withColumn(into, F.lit(None).cast(f"struct<{LEAKS.replace(' long', ':long').replace(' array', ':array')}>"))
    phrases = None
    for items in _blocks(_passages(benchmark, window, item, item_text)):
        if phrases:
            found = computed_once(found)
            phrases.destroy()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(items, window))
        found = found.withColumn(into, _searcher(phrases)(F.col(text), F.col(into)))
    return found


def leak_report(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``id, n_words, n_hit, n_items, items_sha256, contaminated``, one row per input row.

    ``items_sha256`` is the digest of the found item ids, sorted as strings and joined by commas.
    """
    found = find_leaks(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), benchmark, **settings)
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return (found.select(F.col("id").alias(id), "leaks.n_words", hit.alias("n_hit"), "leaks.items")
            .select(id, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The documents that hold no window of the benchmark, columns as before."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return find_leaks(packed, benchmark, **settings).filter(F.size("leaks.spans") == 0).select("row.*")
