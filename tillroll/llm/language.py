"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and each bit a binary classifier over
character 3-grams (log-odds of the languages with a 1 against those with a 0).
A text gets the language whose codeword costs least, each bit weighing by how well
its classifier separates its two sides, so that a few wrong bits are outvoted.

Every text is nearest to some codeword, even one in a language never learned.  Such a
text is made of 3-grams that its nearest language hardly uses, and is marked foreign.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 14
#: Languages up to which every way to split them in two is a bit of the code.
EXHAUSTIVE = 6
#: A text whose two best languages are nearer than this in probability is ambiguous.
AMBIGUOUS = 0.1
#: A text is foreign if its 3-grams are less usual than this, from 0 (random ones) to 1 (those of the language's own texts).
FOREIGN = 0.4


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed 3-gram of the lower-cased UTF-8 text occurs, the text's ends counting as blanks."""
    units = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = (units[:-2] * np.uint32(0x9E3779B1)) ^ (units[1:-1] * np.uint32(0x85EBCA6B)) ^ (units[2:] * np.uint32(0xC2B2AE35))
    return np.bincount((grams ^ (grams >> 15)) & (BUCKETS - 1), minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.  Few languages: every split in two; more:
    random balanced splits, 12 for each doubling of the number of languages."""
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return 1 - 2 * (splits[None, :] >> np.arange(languages)[:, None] & 1)
    draws = np.random.default_rng(0)
    balanced = np.resize([1, -1], languages)
    return np.stack([draws.permutation(balanced) for _ in range(12 * int(np.ceil(np.log2(languages))))], axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # language x bit
    weights: np.ndarray  # bit x bucket: log-odds of a 3-gram
    scale: np.ndarray    # bit: usual size of a margin
    usage: np.ndarray    # language x bucket: log share of a 3-gram
    foreign: np.ndarray  # language: mean log share below which a text isn't in it

    def predict(self, text: str | None) -> tuple[str, float, bool, bool]:
        """Language, its probability, whether the text may as well be in another one, and whether in none of them."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False, False
        counts = gram_counts(text)
        margins = self.weights @ counts / counts.sum()
        # logistic loss of each bit, in units of the usual margin, over as many grams as give real evidence
        evidence = min(counts.sum(), 50) * np.abs(self.scale)
        loss = (np.logaddexp(0, -self.codes * (margins / self.scale)) * evidence).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(np.argmax(chance))
        rest = np.delete(chance, best)
        foreign = bool(self.usage[best] @ counts / counts.sum() < self.foreign[best])
        close = bool(len(rest) and chance[best] - rest.max() < AMBIGUOUS)
        return self.languages[best], float(chance[best]), close or foreign, foreign


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit from every labelled text.  Rows without a label or a letter are left out.

    Executors add up 3-gram shares per language; the driver receives those sums
    only (languages x ``BUCKETS`` numbers, whatever the size of the corpus).
    """
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, content in zip(batch["label"], batch["content"]):
                if has_letter(content):
                    counts = gram_counts(content)
                    total = sums.setdefault(label, np.zeros(BUCKETS))
                    total += counts / counts.sum()
        for label, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"label": label, "bucket": used, "share": total[used]})

    rows = (labelled.select(F.col(lang).alias("label"), F.col(text).alias("content")).dropna()
            .mapInPandas(shares, "label string, bucket int, share double")
            .groupBy("label", "bucket").agg(F.sum("share").alias("share")).toPandas())
    languages = sorted(rows["label"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[rows["label"].map({name: i for i, name in enumerate(languages)}).to_numpy(int), rows["bucket"].to_numpy(int)] = rows["share"]
    table = table / table.sum(axis=1, keepdims=True) + 1e-6
    usage = np.log(table)
    foreign = FOREIGN * (table * usage).sum(axis=1) + (1 - FOREIGN) * usage.mean(axis=1)
    if len(languages) < 2:  # nothing to tell apart
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros((1, BUCKETS)), np.ones(1), usage, foreign)
    codes = codewords(len(languages))
    ones, zeros = (codes.T > 0).astype(float), (codes.T < 0).astype(float)
    weights = np.log(ones @ table / ones.sum(axis=1, keepdims=True)) - np.log(zeros @ table / zeros.sum(axis=1, keepdims=True))
    expected = table @ weights.T * codes  # margin of each language's usual text, bit by bit
    return LanguageModel(languages, codes, weights, np.maximum(np.abs(expected).mean(axis=0), 1e-9), usage, foreign)


def detect(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` (``und`` for a text that is null or has no letter), ``score`` (0 to 1), ``ambiguous`` and ``foreign``."""
    shared = model

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean, foreign boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous", "foreign"])

    return of(text)


def held_out(id: Column) -> Column:
    """A third of the ids, by checksum, never learned from."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Language of every text, learned from the labels outside the held-out third:
    ``id, held_out, lang_pred, score, ambiguous, foreign``, one row per input row."""
    model = train(docs.filter(~held_out(F.col(id))), text, lang)
    found = docs.select(F.col(id), held_out(F.col(id)).alias("held_out"), detect(model, F.col(text)).alias("found"))
    return found.select(id, "held_out", "found.*")
