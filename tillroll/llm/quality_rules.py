"""Quality rules: texts that repeat themselves, or whose letters or words are unlike those of any language.

A text's character classes and its most common words are two histograms.  Each
language has the same two over all its texts, and a text is as unusual as its
Jensen-Shannon distance (0 to 1) from the nearest language.  Tables, lists of names,
shouting and symbols between the words all lie far off, in whatever language.  Few
words make a rough histogram, so short texts may lie further off, by as much as a
fair sample of their length would, and very short ones aren't compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of each language that are told apart; the others count as one.
COMMON_WORDS = 30
#: Largest usual distances, for words beyond what chance explains.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.27, 0.12
#: A text with fewer words or characters isn't compared, and a language with fewer words isn't compared with.
LEAST_WORDS, LEAST_CHARACTERS, LEAST_LANGUAGE_WORDS = 50, 200, 5_000
SPACE, SYMBOL, CAPITAL, LETTER, DIGIT, OTHER = range(6)
_WORD = re.compile(r"[^\W\d_]+")


def _character_class(character: str) -> int:
    if character in " \t\n\r\x0b\x0c":
        return SPACE
    if character in "#*$%&|<>":
        return SYMBOL
    if character.isalpha():
        return CAPITAL if character.isupper() else LETTER
    return DIGIT if character.isdigit() else OTHER


_CLASSES = np.array([_character_class(chr(code)) for code in range(1 << 16)], np.uint8)


def class_counts(text: str) -> np.ndarray:
    """Characters of each class; those beyond the basic plane count as others."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(_CLASSES[np.minimum(codes, 0xFFFF)], minlength=6)


def word_counts(text: str) -> Counter[str]:
    """Runs of letters, in lower case."""
    return Counter(_WORD.findall(text.lower()))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words in any run of ``window`` words that occurs more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = ids[:len(ids) - window + 1]
    for place in range(1, window):  # number the runs one word longer
        runs = np.unique(runs * len(ids) + ids[place:place + len(runs)], return_inverse=True)[1]
    repeats = np.flatnonzero(np.bincount(runs)[runs] > 1)
    covered = np.zeros(len(ids), bool)
    for place in range(window):
        covered[repeats + place] = True
    return int(covered.sum())


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of a histogram from each row of shares."""
    shares = np.broadcast_to(counts / counts.sum(), references.shape)
    middle = np.maximum((shares + references) / 2, 1e-300)

    def divergence(of: np.ndarray) -> np.ndarray:
        return (of * np.log2(np.maximum(of, 1e-300) / middle)).sum(axis=1)

    return np.sqrt(np.maximum(divergence(shares) + divergence(references), 0) / 2)


@dataclass
class Languages:
    """Shares of the character classes, and of the common words and all others, one row per language."""
    classes: np.ndarray
    common: list[str]
    words: np.ndarray

    def distance(self, text: str, classes: np.ndarray) -> tuple[float | None, float | None, bool]:
        """Distance of the characters and of the words from the nearest language, and whether both are usual."""
        counts = word_counts(text)
        total = sum(counts.values())
        if not len(self.words) or total < LEAST_WORDS or classes.sum() < LEAST_CHARACTERS:
            return None, None, True
        known = [counts[word] for word in self.common]
        character = float(distances(classes, self.classes).min())
        word = float(distances(np.array([*known, total - sum(known)]), self.words).min())
        chance = np.sqrt(COMMON_WORDS / (8 * total * np.log(2)))  # usual distance of a fair sample
        return character, word, bool(character <= MOST_CHARACTER_DISTANCE and word <= MOST_WORD_DISTANCE + chance)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Histograms of every language over all its texts.  Unlabelled texts are left out.

    Tasks add up words batch by batch, so none holds a language's vocabulary.  The
    driver gets the common words of each language only.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                words, classes = Counter(), np.zeros(6, np.int64)
                for content in texts:
                    words.update(_WORD.findall(content.lower()))
                    classes += class_counts(content)
                yield pd.DataFrame({"lang": name, "kind": "word", "name": ["", *words], "n": [words.total(), *words.values()]})
                yield pd.DataFrame({"lang": name, "kind": "class", "name": [*map(str, range(6))], "n": classes})

    counted = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
               .mapInPandas(count, "lang string, kind string, name string, n long")
               .groupBy("lang", "kind", "name").agg(F.sum("n").alias("n")))
    # The row for all words comes first, being at least as large as any.
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name"))
    rows = counted.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS + 1).toPandas()
    found = rows.pivot(index="lang", columns=["kind", "name"], values="n").sort_index(axis=1).fillna(0)
    found = found[found["word"][""] >= LEAST_LANGUAGE_WORDS] if len(found) else found
    if found.empty:
        return Languages(np.empty((0, 6)), [], np.empty((0, 1)))
    words = found["word"].drop(columns="")
    words[""] = found["word"][""] - words.sum(axis=1)
    return Languages(_shares(found["class"]), list(words.columns[:-1]), _shares(words))


def _shares(counts: pd.DataFrame) -> np.ndarray:
    return counts.div(counts.sum(axis=1), axis=0).to_numpy(float)


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(languages: Languages, text: Column) -> Column:
    def one(content: str | None) -> tuple:
        content = content or ""
        raw, classes = content.encode(), class_counts(content)
        words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
        return (len(words), int(classes.sum() - classes[SPACE]), int(classes[SYMBOL]), len(lines) - len(set(lines)),
                repeated_words(words), *languages.distance(content, classes))

    schema = f"{MEASURES}, character_distance double, word_distance double, usual boolean"

    @F.pandas_udf(schema)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([one(content) for content in texts], columns=[c.split()[0] for c in schema.split(", ")])

    return of(text)


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``id``, the measures, ``base_failed``, ``kept`` and both distances, one row per input row.

    ``base_failed``: under 50 words, or over half of the words in repeated runs of
    three.  Such texts aren't kept, nor are those unlike every language.  A null text
    has no words.  Where no language has enough labelled words, distances are null
    and the base rules decide alone.
    """
    found = docs.select(F.col(id), measure(learn_languages(docs, text, lang), F.col(text)).alias("found"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.select(id, "found.*").withColumns({"base_failed": failed, "kept": ~failed & F.col("usual")})
            .select(id, *[c.split()[0] for c in MEASURES.split(", ")], "base_failed", "kept", "character_distance", "word_distance"))
