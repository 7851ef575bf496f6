"""Language-model scores of documents by stupid backoff over word pairs.

Documents are hashed into blocks of a bounded amount of text.  Each block counts its own
words and word pairs, so a frequent pair leaves it once, however often it occurs.  Those
count tables are partitioned by the hash of the word or pair and added up over the corpus;
the totals are joined back to the blocks and summed per document.  A text's own words
and pairs are taken off the totals first, so it is scored by what all others hold.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: What a word's own frequency is worth where the pair is unknown.
BACKOFF = 0.4
#: Bytes of text in a block, on average.  The larger a block, the fewer pairs recur between blocks.
BLOCK_BYTES = 24 << 20
#: Ranges of keys for each block there is, so that adding up a range takes far less memory than a block.
RANGES_PER_BLOCK = 8

#: Stands before the first word of a text.
_START = np.uint64(xxh3_64_intdigest(b" "))
#: An odd factor that makes a pair's key depend on the order of its words.
_BEFORE = np.uint64(0xC2B2AE3D27D4EB4F)
#: The key under which the number of all words is counted.
_ALL_WORDS = np.uint64(0)


def _word_keys(text: str | None) -> list[int]:
    """64-bit keys of a text's words, with the start before them; none without words."""
    words = [xxh3_64_intdigest(word) for word in (text or "").lower().encode().split()]
    return [_START, *words] if words else words


def _pair_keys(words: np.ndarray) -> np.ndarray:
    return words[:-1] * _BEFORE + words[1:]


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all their first bytes before all their second ones: the high bytes then compress to little."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pd.Series, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(part, np.uint8).reshape(8, -1).T.copy().view(kind)[:, 0] for part in packed]


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.append(0, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)


def _count_block(docs: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """The count table of a block, cut into equal ranges of keys."""
    # All keys lie in one array that is sorted in place, as copies of them are what a block takes memory for.
    words = np.fromiter(chain.from_iterable(map(_word_keys, docs["text"])), np.uint64)
    pairs = _pair_keys(words)[words[1:] != _START]
    n_words, keys = len(pairs), np.concatenate([[_ALL_WORDS], words, pairs])
    del words, pairs
    keys.sort()
    starts = _starts(keys)
    times = np.diff(starts, append=len(keys))
    times[0], keys = n_words, keys[starts]
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = _starts(part)
    return pd.DataFrame({"part": part[starts].astype(np.int64), "block": docs["block"].iloc[0],
                         "keys": map(_pack, np.split(keys, starts[1:])), "counts": map(_pack, np.split(times, starts[1:]))})


def _add_up(tables: pd.DataFrame) -> pd.DataFrame:
    """One range of keys: for each block, its keys that occur more than once in the corpus, and how often."""
    keys, times = _unpack(tables["keys"], np.uint64), _unpack(tables["counts"], np.int64)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, np.concatenate(times))
    totals = np.split(totals[at], np.cumsum([len(part) for part in keys])[:-1])
    return pd.DataFrame({"block": tables["block"], "keys": [_pack(k[n > 1]) for k, n in zip(keys, totals)],
                         "counts": [_pack(n[n > 1]) for n in totals]})


def _score_block(docs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    # Ranges of keys don't overlap and are sorted within, so in the order of their first keys they are sorted as a whole.
    ranges = sorted(zip(_unpack(totals["keys"], np.uint64), _unpack(totals["counts"], np.int64)),
                    key=lambda part: part[0][:1].tolist())
    keys, counts = map(np.concatenate, zip(*ranges, ([np.uint64(np.iinfo(np.uint64).max)], [1])))
    del ranges

    def elsewhere(wanted):
        """How often each key occurs outside of the text that it was taken from."""
        distinct, at, own = np.unique(wanted, return_inverse=True, return_counts=True)
        place = np.searchsorted(keys, distinct)
        total = np.where(keys[place] == distinct, counts[place], 1)  # what isn't listed occurs once
        return (total - own)[at]

    all_words = counts[np.searchsorted(keys, _ALL_WORDS)]
    scores = []
    for text in docs["text"]:
        words = np.array(_word_keys(text), np.uint64)
        words, pairs = elsewhere(words), elsewhere(_pair_keys(words))
        unusual = BACKOFF * np.maximum(words[1:], 1) / max(all_words - len(pairs), 1)
        shares = np.where(pairs > 0, pairs / np.maximum(words[:-1], 1), unusual)
        scores.append((len(pairs), np.log(shares).sum()))
    return pd.DataFrame(scores, columns=["n", "log"]).assign(id=docs["id"].array)[["id", "n", "log"]]


def score_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, log_score, mean_log_score``: natural logarithms, counted over all of ``docs``.

    A word scores count(pair) / count(predecessor) if any other text has the pair, else
    ``BACKOFF`` times its share of all words, all counted without the scored text; a word
    of no other text counts as seen once.  One row per distinct id: rows that repeat
    an id add up to one document.  Texts that are null or have no words score 0 over 0
    words, with a null mean.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # Both the counting and the scoring read this one exchange of the texts.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(blocks, "block")
    # A block has a row for each range it has keys in: never more rows than keys, however many the ranges.
    counts = rows.groupBy("block").applyInPandas(lambda block: _count_block(block, blocks * RANGES_PER_BLOCK),
                                                 "part long, block long, keys binary, counts binary")
    totals = counts.groupBy("part").applyInPandas(_add_up, "block long, keys binary, counts binary")
    scores = (rows.groupBy("block").cogroup(totals.groupBy("block"))
              .applyInPandas(_score_block, "id long, n long, log double"))
    return (scores.groupBy("id").agg(F.sum("n").alias("n_words"), F.sum("log").alias("log_score"))
            .select(F.col("id").alias(id), "n_words", "log_score",
                    F.expr("try_divide(log_score, n_words)").alias("mean_log_score")))
