"""Quality rules: measures against plain counting, verdicts on made-up junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import quality_rules

COMMON = {"en": "the and that with from this they was for are".split(), "de": "der und nicht mit auch eine werden ist das ein".split()}


def prose(draw, lang, words):
    """Invented sentences: half common words of the language, half random ones."""
    rest = lambda: "".join(draw.choices("abcdefghilmnorstu", k=draw.randrange(3, 9)))
    return ". ".join(" ".join(draw.choice(COMMON[lang]) if draw.random() < 0.5 else rest() for _ in range(10)).capitalize()
                     for _ in range(words // 10))


def count_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counting(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("ab  \n\n#é|😀", k=draw.randrange(80))) for _ in range(300)] + [None, "", "a b a b", "a b c", "x y z " * 9000]
    table = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    rows = sorted(quality_rules.judge_quality(table).collect())
    assert [tuple(r)[1:6] for r in rows] == [count_plainly(t) for t in texts]
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in rows)
    assert all(r["kept"] != r["base_failed"] and r["word_distance"] is None for r in rows)  # no language to compare with
    assert quality_rules.judge_quality(table.limit(0)).count() == 0


def test_junk_is_unlike_every_language(spark):
    draw = random.Random(9)
    good = [(prose(draw, lang, draw.randrange(80, 600)), lang) for lang in draw.choices(["en", "de"], k=200)]
    junk = [(" | ".join("".join(draw.choices("abcdefghilmnorstu", k=7)) for _ in range(200)), "en"),  # a table
            (good[0][0].upper() + "!!", "en"), (re.sub(" ", "%%% ", good[1][0]), None)]
    table = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(good + junk)], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(table.union(table.limit(1))).collect()}
    assert kept == {i: i < 200 for i in range(203)}
    unlabelled = table.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    assert {r["doc_id"] for r in quality_rules.judge_quality(unlabelled).filter("NOT kept").collect()} == {200, 201, 202}


def test_distance():
    references = np.array([[0.5, 0.5, 0], [0, 0, 1.0]])
    assert quality_rules.distances(np.array([3, 3, 0]), references) == pytest.approx([0, 1])
    assert quality_rules.distances(np.array([4, 0, 0]), references)[0] == pytest.approx(np.sqrt((np.log2(4 / 3) + 0.5 * np.log2(2 / 3) + 0.5) / 2))
