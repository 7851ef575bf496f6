"""The audit against running every order of the filters over the rows."""

import random
import re
from collections import Counter
from itertools import permutations

from tillroll.llm import filter_audit


def run_every_order(rows, labels):
    smallest = {}
    for id, text, _ in rows:
        if id is not None:
            smallest[text or ""] = min(smallest.get(text or "", id), id)
    parts = {}
    for id, text, lang in rows:
        words, content = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": re.search("[#$%&*|]", content),
                 "C": 100 * len(re.findall("[A-Z]", content)) > 3 * len(content), "E": id is not None and smallest[content] < id}
        marks = [any(of == id is not None and values[i] == 1 for of, *values in labels) for i in range(2)]
        parts.setdefault(lang or "", []).append((frozenset(f for f, failed in fails.items() if failed), *marks))
    result = []
    for part, texts in parts.items():
        credit, steps = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = texts
            for step, name in enumerate(order, 1):
                gone, left = [t for t in left if name in t[0]], [t for t in left if name not in t[0]]
                credit[name] += len(gone)
                steps.append((name, (part, order, step, len(left), len(gone), sum(name in t[0] for t in texts) - len(gone),
                                     sum(t[0] == {name} for t in texts), sum(t[1] for t in gone), sum(t[2] for t in gone))))
        result += [(*values, credit[name]) for name, values in steps]
    return sorted(result)


def test_audit_equals_running_every_order(spark):
    draw = random.Random(3)
    texts = [None, "", "a b", "A B #"] + [" ".join(draw.choices(["ab", "Cd", "e%"], [90, draw.choice([1, 20]), draw.choice([0, 1])], k=draw.choice([150, 250])))
                                         for _ in range(6)] + [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 5000)]
    rows = [(draw.choice([None, *range(40)]), draw.choice(texts), draw.choice(["en", "de", "", None])) for _ in range(150)]
    rows += [(3, texts[-1], "en"), (3, texts[-1], "en"), (4, texts[-1], "fr")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 40, 2)] + [(2, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks)
    assert sorted(map(tuple, found.collect())) == run_every_order(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0


def test_ranges_cover_every_order_once():
    for failed in range(1, 32):
        covered = Counter(rank for _, start, end in filter_audit.removal_ranges(failed, 5) for rank in range(start, end))
        assert covered == dict.fromkeys(range(120), 1)
    assert filter_audit.removal_ranges(0, 5) == []
