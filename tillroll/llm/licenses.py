"""Find the licence of each file of a source tree.

Known notices, file headers and full licence texts are compared with a file by the cosine
of their TF-IDF word vectors: with each line, with licence files as a whole, and with every
run of as many words as the known text has, so that line breaks and comment marks don't
matter.  A file that states none inherits the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files as package_files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
                 "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed. "
                 "Preamble The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                 "specifically designed to ensure cooperation with the community in the case of network server software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International "
                  "Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial "
                     "4.0 International Public License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: File headers of the GNU licences: the grant alone, and with the two paragraphs that usually follow.
GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
             "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
GNU_HEADER = GNU_GRANT + (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                          "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
                          "You should have received a copy of the GNU {0} along with this program.")
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Words that name a licence: "released under the license" is close to a notice but says nothing without them.
NAMING = frozenset("affero apache attribution bsd cc gnu lesser library mit mozilla nc noncommercial".split())
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
SIMILAR = 0.8
#: A licence file may hold only the start of the licence; so many words of it are known as a text of their own.
OPENING_WORDS = 100
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def known_texts() -> list[tuple[str, str]]:
    """Identifier and wording of every notice, header, full licence text and its opening."""
    short = [(name, text) for name, texts in NOTICES.items() for text in texts]
    headers = [(name, header.format(*of)) for name, of in GNU.items() for header in (GNU_GRANT, GNU_HEADER)]
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files(__package__).joinpath("license_texts").iterdir()
            if f.name.endswith(".txt")]
    openings = [(name, " ".join(text.split()[:OPENING_WORDS])) for name, text in full]
    return short + headers + sorted(openings + full)


class Known(NamedTuple):
    name: str
    words: int
    naming: tuple[str, ...]
    weights: dict[str, float]
    length: float

    def named_in(self, words: Mapping[str, float]) -> bool:
        return all(map(words.get, self.naming))


class Notices:
    """Known texts as word vectors; ``rarity`` weighs words, those it lacks as the rarest."""

    def __init__(self, texts: list[tuple[str, str]], rarity: dict[str, float], rarest: float):
        self.rarity, self.rarest = rarity, rarest
        self.known = []
        for name, text in texts:
            words = words_of(text)
            self.known.append(Known(name, len(words), tuple(sorted(NAMING.intersection(words))), *self.vector(words)))

    def vector(self, words: list[str]) -> tuple[dict[str, float], float]:
        weights = {w: n * self.rarity.get(w, self.rarest) for w, n in Counter(words).items()}
        return weights, math.sqrt(sum(x * x for x in weights.values()))

    def similarity(self, words: list[str], known: Known) -> float:
        weights, length = self.vector(words)
        if not known.named_in(weights):
            return 0.0
        return sum(x * known.weights.get(w, 0.0) for w, x in weights.items()) / (length * known.length)

    def nearest_run(self, words: list[str], known: Known) -> list[str]:
        """The run of as many words as the known text has that is most similar to it."""
        counts: Counter[str] = Counter()
        product = square = best = 0.0
        start = 0
        for i, word in enumerate(words):
            weight = self.rarity.get(word, self.rarest)
            square += (2 * counts[word] + 1) * weight * weight
            product += weight * known.weights.get(word, 0.0)
            counts[word] += 1
            if i >= known.words:
                gone = words[i - known.words]
                weight = self.rarity.get(gone, self.rarest)
                counts[gone] -= 1
                square -= (2 * counts[gone] + 1) * weight * weight
                product -= weight * known.weights.get(gone, 0.0)
            if i >= known.words - 1 and product * product > best * square and known.named_in(counts):
                best, start = product * product / square, i - known.words + 1
        return words[start:start + known.words]

    def best(self, text: str, whole: bool) -> tuple[float, str | None]:
        """The most similar known text to any passage, if it reaches ``SIMILAR``."""
        lines = [words_of(line) for line in text.split("\n")]
        words = [w for line in lines for w in line]
        present = set(words)
        found: tuple[float, str | None] = (0.0, None)
        for known in self.known:
            if not present.issuperset(known.naming):
                continue
            # No passage is more similar than the part of the known text whose words the file has.
            if sum(x * x for w, x in known.weights.items() if w in present) < (SIMILAR * known.length) ** 2 * (1 - 1e-9):
                continue
            passages = [*filter(None, lines), self.nearest_run(words, known), *([words] if whole else [])]
            found = max(found, (max(self.similarity(p, known) for p in passages), known.name), key=lambda f: (f[0], f[1] or ""))
        return found if found[0] >= SIMILAR else (0.0, None)


def word_rarity(files: DataFrame, text: str) -> Notices:
    """Inverse document frequency, over all files, of the words that known texts use."""
    texts = known_texts()
    wanted = {w for _, t in texts for w in words_of(t)}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for content in batch["text"]:
                seen[""] += 1  # the number of files
                seen.update(wanted.intersection(words_of(content or "")))
        yield pd.DataFrame(list(seen.items()), columns=["word", "n"])

    found = files.select(F.col(text).alias("text")).mapInPandas(present, "word string, n long")
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop("", 0)
    return Notices(texts, {w: 1 + math.log((1 + total) / (1 + n)) for w, n in counts.items()}, 1 + math.log(1 + total))


def scan_licenses(files: DataFrame, id: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """``id, path, license, score, found_in``, one row per input row.

    ``found_in`` is ``file`` where the file states the licence itself, else the directory
    it is inherited from; both are null where no licence applies.  Ties go to the
    identifier last in the alphabet.  A null text states nothing; a null path inherits
    nothing.  Of several licence files in a directory the best match counts.
    """
    notices = word_rarity(files, text)

    @F.pandas_udf("license string, score double")
    def stated(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, whole in batches:
            rows = []
            for content, is_license in zip(texts, whole):
                score, name = notices.best(content or "", is_license)
                rows.append((name, score) if name else (None, None))
            yield pd.DataFrame(rows, columns=["license", "score"]).astype({"score": "float64"})

    is_license = F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False))
    own = files.select(F.col(id).alias("id"), F.col(path).alias("path"), is_license.alias("is_license"),
                       stated(F.col(text), is_license).alias("own")).select("id", "path", "is_license", "own.*")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    folders = (own.filter("is_license AND license IS NOT NULL").groupBy(folder.alias("folder"))
               .agg(F.max(F.struct("score", "license")).alias("best")))
    # Every directory above each directory that holds files, joined to those with a licence file.
    steps = F.split("below", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (own.select(folder.alias("below")).filter("below IS NOT NULL").distinct().select("below", above.alias("above"))
               .join(folders, F.col("above") == F.col("folder"))
               .groupBy("below").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "best")).alias("near")))
    return own.join(nearest, folder == F.col("below"), "left").select(
        F.col("id").alias(id), F.col("path").alias(path), F.coalesce("license", "near.best.license").alias("license"),
        F.coalesce("score", "near.best.score").alias("score"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("near.folder")).alias("found_in"))
