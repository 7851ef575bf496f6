"""Runs of repeated words against a search for every period."""

import hashlib
import random

from tillroll.llm import periodic_runs

COLUMNS = "doc_id long, text string, runs string, found int"


def every_run(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw):
    words = [b"a"]
    while len(words) < draw.randrange(70):
        back = draw.randrange(1, min(len(words), 12) + 1)
        words += draw.choices([b"a", b"b", b"c"], k=draw.randrange(1, 9)) if draw.random() < 0.5 else words[-back:] * draw.randrange(1, 6)
    return words


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(4000):
        words = repetitive(draw)
        assert periodic_runs.periodic_runs(words) == every_run(words)
        assert periodic_runs.periodic_runs(words, least=4) == every_run(words, least=4)


def test_long_and_uniform_texts():
    assert periodic_runs.periodic_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert periodic_runs.periodic_runs([b"%d" % (i % 9000) for i in range(60_000)]) == [(0, 60_000, 9000)]


def test_report_of_odd_rows(spark):
    twice = "x " + "a b c d e f g " * 2 + "a"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "é " * 12), (5, twice), (5, twice), (None, "one two"), (7, "u\x0bv\x1cw")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS)
    found = {r["doc_id"]: r for r in periodic_runs.run_report(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert periodic_runs.run_report(table).count() == len(rows)
    for empty in (1, 2, 3):
        assert tuple(found[empty])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[4])[1:] == (1, 0, 12, 1, 12_000, digest("0,12,1\n"), digest("é"))
    assert tuple(found[5])[1:] == (1, 1, 15, 7, 2_142, digest("1,15,7\n"), digest("x a b c d e f g"))
    assert found[7]["collapsed_sha256"] == digest("u v\x1cw")
    assert periodic_runs.run_report(table.limit(0)).count() == 0
