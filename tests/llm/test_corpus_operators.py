"""Each operator against a brute-force version or hand-worked rows, odd rows included."""

import html
import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (backoff_scores, decontamination, language, licenses, mixing, near_duplicates, page_text,
                          token_counts, url_filter, vector_search)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, fp int, leaks string"


def docs(spark, *texts, source="a", lang="en"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, 0, "x", 1, "y") for i, t in enumerate(texts)], DOCS)


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, draw = tokenizers.Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(draw.choices("ab'stdré \t\n\r\x0b\x1c\x85 ​漢²Ⅷ😀_-!", k=draw.randrange(50))) for _ in range(300)]
    texts += ["", "x<|endoftext|> y", "word " * 3000, "a" * 20000]
    rows = token_counts.count_tokens(docs(spark, *texts, None), path).collect()
    expected = [len(reference.encode(t, add_special_tokens=False).ids) for t in texts] + [0]
    assert [r["n_tokens"] for r in sorted(rows)] == expected
    assert [r["n_bytes"] for r in sorted(rows)] == [len(t.encode()) for t in texts] + [0]
    assert token_counts.count_tokens(docs(spark, "a").limit(0), path).count() == 0


def brute_leaks(texts, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    result = []
    for text in texts:
        have, hit, names = words(text), set(), set()
        for item, phrase in items:
            want = words(phrase)
            n = min(window, len(want))
            windows = {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if n else set()
            for i in range(len(have)):
                if n and tuple(have[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(item))
        result.append((len(have), len(hit), len(names)))
    return result


@pytest.mark.parametrize("block, passage", [(8_000_000, 10_000), (20, 1)])
def test_leaks_equal_brute_force(spark, monkeypatch, block, passage):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    monkeypatch.setattr(decontamination, "PASSAGE_WORDS", passage)
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["A", "b", "c", "é", "x-y"], k=draw.randrange(40))) for _ in range(60)] + [None, "", "..", "a b c d " * 500]
    items = [(1, "a b c a b"), (2, "b"), (3, None), (4, ""), (5, "c é c"), (6, "a b c a b"), (7, "zz a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted(decontamination.leak_report(docs(spark, *texts), benchmark, window=4).collect())
    assert [(r["n_words"], r["n_hit"], r["n_items"]) for r in rows] == brute_leaks(texts, items, 4)
    clean = decontamination.without_leaks(docs(spark, *texts), benchmark, window=4)
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in rows if not r["contaminated"]}
    assert decontamination.leak_report(docs(spark, "a b"), benchmark.limit(0)).first()["n_words"] == 2


@pytest.mark.parametrize("compared", [2_000, 1])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, compared):
    monkeypatch.setattr(near_duplicates, "COMPARED_AT_ONCE", compared)
    draw = random.Random(7)
    base = draw.choices([f"w{i}" for i in range(500)], k=400)
    texts = [None, "", "one", "One", "two words"]
    for _ in range(80):
        copy = list(base)
        copy[draw.randrange(400)] = draw.choice(["new", "words"])
        texts.append(" ".join(copy if draw.random() < 0.7 else draw.choices(base, k=60)))
    rows = sorted(near_duplicates.near_duplicates(docs(spark, *texts)).collect())
    prints, group = [r["fp"] for r in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert [r["component_id"] for r in rows] == group
    kept = near_duplicates.one_of_each(docs(spark, *texts).union(docs(spark, *texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_one_of_each_group_stays_whatever_the_ids(spark):
    first, second, third = ("".join(f"{w}{i} " for i in range(50)) for w in "abc")
    rows = [(1, first), (1, second), (2, second), (None, third), (None, third), (None, first), (3, first)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (1, second), (None, third)], key=str)


def test_threshold_plan_covers_the_distance():
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 2, (300, 64)).astype(float)
    for distance in (0, 2, 4):
        masks = [m & (1 << 64) - 1 for m in near_duplicates.part_masks(near_duplicates.plan_parts(300, bits.T @ bits, distance))]
        for _ in range(200):
            difference = sum(1 << int(b) for b in draw.choice(64, distance, replace=False))
            assert any(difference & mask == 0 for mask in masks)


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 80), draw.choice(["a", "b", "c", "d", None])) for i in range(1500)] + [(9000, None, "b"), (9001, "", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(table).collect()
    assert len(report) == len(rows) and sorted(report) == sorted(mixing.mix_report(table).collect())
    targets = {r["source_size"]: r["target"] for r in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in report))
    for size, target in targets.items():
        assert target <= 2 * size
        assert sum(r["taken"] for r in report if r["source_size"] == size) == pytest.approx(target, rel=0.01)
    assert all(r["taken"] <= 2 * r["size"] for r in report)
    assert mixing.mix(table).columns == table.columns
    assert mixing.mix_report(table.limit(0)).count() == 0


def test_rates_are_exponential_in_size_up_to_the_limit(spark):
    size, count = np.array([0.0, 1, 5, 20, 100]), np.array([3, 50, 20, 10, 2])
    shares = {None: 0.01, "a": 0.5, "b": 1, "c": 1.4, "d": 1.9, "e": 2}
    cells = spark.createDataFrame([(name, int(s), int(n)) for name in shares for s, n in zip(size, count)], "source string, size long, n long")
    targets = spark.createDataFrame([(name, float(share * (size @ count))) for name, share in shares.items()], "source string, target double")
    exponents = dict(map(tuple, mixing.balanced_exponents(cells, targets).collect()))
    assert set(exponents) == set(shares)
    for name, share in shares.items():
        rate = np.minimum(np.exp(exponents[name] * size), 2)
        assert rate @ (size * count) == pytest.approx(share * (size @ count), rel=1e-6)
        assert share in (1, 2) or np.ptp(rate[size > 0]) > 0.1


def test_source_weights_and_the_limit(spark):
    # 700 words in all, so 1050 to give: 5, 2, 1 and again 5 thirteenths of them, but a source gives at most twice its own
    held = {"a": 100, "b": 200, "c": 300, None: 100}
    table = spark.createDataFrame([(name, size) for name, size in held.items()], "source string, source_size long")
    given = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 1.5).collect()}
    left = 1050 - 200 - 200  # a and the null source are full
    assert given == pytest.approx({"a": 200, None: 200, "b": 400, "c": left - 400})
    alone = mixing.source_targets(table.filter("source IN ('b', 'c')"), (5, 2, 1), 0.5).collect()
    assert {r["source"]: r["target"] for r in alone} == pytest.approx({"b": 250 * 5 / 7, "c": 250 * 2 / 7})


def test_languages_never_learned_are_foreign(spark):
    draw = random.Random(4)
    words = {"en": "the and that with from this they".split(), "de": "der und nicht mit auch eine werden".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=15)), lang) for i, lang in enumerate(draw.choices(list(words), k=200))]
    rows += [(900, "Это русский текст о погоде и природе", None), (901, "今天天气很好，我们去公园散步吧", None), (902, "7 -", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(table).collect()}
    assert {i for i, r in found.items() if r["foreign"]} == {900, 901} and found[900]["ambiguous"] and found[901]["ambiguous"]
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == set(range(200))


def test_language_on_held_out_texts(spark):
    draw = random.Random(4)
    words = {"en": "the and that with from this they".split(), "de": "der und nicht mit auch eine werden".split(),
             "fr": "les et que dans pour une être".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=15)), lang) for i, lang in enumerate(draw.choices(list(words), k=300))]
    rows += [(900, None, "en"), (901, "123 ...", "en"), (902, "", None)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows[:300]}
    assert all(r["lang_pred"] == truth[r["doc_id"]] for r in found if r["doc_id"] < 300 and r["held_out"])
    assert {(r["lang_pred"], r["score"]) for r in found if r["doc_id"] >= 900} == {("und", 0.0)}
    unlabelled = spark.createDataFrame([(1, "the")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert language.identify(unlabelled).first()["lang_pred"] == "und"


def test_corpus_without_labels_keeps_its_texts(spark):
    table = docs(spark, "the", "été", "漢字", "12 ...", "", None, lang=None)
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {0, 1, 2}


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = [(int(i), [float(x) for x in draw.normal(size=4).round(1)]) for i in range(300)]
    odd = [(1000, None), (1001, [None, 1.0, 1.0, 1.0]), (1002, [float("nan")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    scaled = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in vectors}
    expected = []
    for query in range(0, 300, 100):
        best = sorted((-int(scaled[query] @ v), i) for i, v in scaled.items() if i != query)[:10]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % 100 == 0).collect())) == expected


def test_url_rules_and_models(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Net/x", "https://example.net/en/1?q", "http://m.example.net/de/", "http://notnet/x", None, "nothing", "http://example.org/en/2", "http://bad.org/xxx"]
    urls += [f"http://example.net/en/{i}" for i in range(20)] + [f"http://bad{i}.net/xxx" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    rows = sorted(url_filter.judge_urls(table, rules).collect())
    assert [tuple(r)[1:5] for r in rows[:4]][:3] == [("a.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
                                                     ("m.example.net", "/de/", "net/", "block")]
    assert (rows[3]["rule"], rows[4]["host"], rows[5]["path"]) == (None, "", "")
    assert (rows[6]["verdict"], rows[7]["verdict"]) == ("allow", "block") and len(rows) == len(urls)
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_page_text(spark):
    page = ("<html><nav>Home</nav><script>x='</p>'</script><article class=post><h1>A &amp; B</h1><p>one\n two<br>three<p>{}"
            "<div class='comments'><div>no</div>no</div></article><footer>f</footer>")
    plain = "<div>Menu</div><div>News {}</div><div>Imprint</div>"
    rows = [(1, "http://a/x1", page.format("same")), (2, "http://a/x2", page.format("same")), (3, "http://b/1", plain.format(1)),
            (4, "http://b/2", plain.format(2)), (5, None, None), (6, "http://c/", html.escape("<p>") + "<p")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two three\nsame", 2: "A & B\none two three\nsame", 3: "News 1", 4: "News 2", 5: "", 6: "<p>"}


def test_copies_keep_their_article(spark):
    plain = "<div>Menu</div><div>{}</div><div>Imprint</div>"
    long = "An article that stands on several pages of the site</div><div>and has two paragraphs"
    articles = {"http://a/1": long, "http://a/2": long, "http://a/3": "News of the day", "http://a/4": long, "http://a/5": long, "http://a/6": long}
    rows = [(i, url, plain.format(article)) for i, (url, article) in enumerate(articles.items())]
    rows += [(10, "http://b/1", plain.format("Only")), (11, "http://b/2", plain.format("Only"))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(table).collect()}
    assert found == {i: a.replace("</div><div>", "\n") for i, a in enumerate(articles.values())} | dict.fromkeys((10, 11), "Menu\nOnly\nImprint")


def test_backoff_scores_by_hand(spark):
    rows = {r["doc_id"]: r for r in backoff_scores.score_documents(docs(spark, "a b", "a b", "a c", None)).collect()}
    # the others: both start with a, and b follows one a of two
    assert rows[0]["log_score"] == pytest.approx(np.log(2 / 2) + np.log(1 / 2))
    # c is in no other text, so it counts as one of their four words
    assert rows[2]["log_score"] == pytest.approx(np.log(2 / 2) + np.log(0.4 * 1 / 4))
    assert (rows[3]["n_words"], rows[3]["mean_log_score"]) == (0, None)


def test_backoff_scores_do_not_depend_on_blocks(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randrange(30))) for _ in range(200)] + ["", None, " \n", "once only", "é " * 5000]
    words = [["<s>", *(t or "").split()] for t in texts]

    def score(at):
        others = [ws for i, ws in enumerate(words) if i != at and len(ws) > 1]
        single, pairs = Counter(w for ws in others for w in ws), Counter(p for ws in others for p in zip(ws, ws[1:]))
        return sum(np.log(pairs[p] / single[p[0]] if pairs[p] else 0.4 * max(single[p[1]], 1) / pairs.total())
                   for p in zip(words[at], words[at][1:]))

    expected = [score(at) for at in range(len(words))]
    for size in (backoff_scores.BLOCK_BYTES, 500):
        monkeypatch.setattr(backoff_scores, "BLOCK_BYTES", size)
        rows = sorted(backoff_scores.score_documents(docs(spark, *texts)).collect())
        assert [r["log_score"] for r in rows] == pytest.approx(expected)
        assert [r["n_words"] for r in rows] == [len(ws) - 1 for ws in words]
    assert backoff_scores.score_documents(docs(spark, "a").limit(0)).count() == 0


def test_counting_a_block_holds_few_copies_of_its_keys():
    texts = pd.DataFrame({"block": 0, "text": [" ".join(f"{i}-{j}" for j in range(500)) for i in range(400)]})
    keys = 8 * 400 * (501 + 500)
    tracemalloc.start()
    try:
        backoff_scores._count_block(texts, 8)
        assert tracemalloc.get_traced_memory()[1] < 6 * keys
    finally:
        tracemalloc.stop()


def test_licenses_are_inherited(spark):
    rows = [(1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b/x.py", "code"), (3, "p/a/COPYING.txt", "Licensed under CC BY-NC 4.0."),
            (4, "q/x.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"), (5, "q/y.py", None), (6, None, "code"), (7, "p/z", "")]
    found = {r["doc_id"]: (r["license"], r["found_in"]) for r in
             licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "file"), 2: ("CC-BY-NC-4.0", "p/a"), 3: ("CC-BY-NC-4.0", "file"), 4: ("Apache-2.0", "file"),
                     5: (None, None), 6: (None, None), 7: ("MIT", "p")}


def test_headers_and_full_licenses_are_found(spark):
    full = dict(text for text in licenses.known_texts() if len(text[1]) > 1000)
    header = textwrap.wrap(licenses.GNU_HEADER.format("General Public License", "3"), 60)
    rows = [(1, "a/COPYING", full["GPL-2.0"]), (2, "a/x.c", "int x;"), (3, "b/x.c", "/*\n * " + "\n * ".join(header) + "\n */\nint x;"),
            (4, "b/y.py", "# This work is licensed under the GNU\n# General Public License, version 2\nx = 1"),
            (5, "c/LICENSE", full["GPL-3.0"][:2000]), (6, "c/x.c", ""), (7, "d/LICENSE", "Copyright A. Person\n" + full["Apache-2.0"]),
            (8, "e/x.c", "# " + "\n# ".join(header).replace("GNU General", "GNU Lesser General")), (9, "f/LICENSE", "It is released under the license.")]
    found = {r["doc_id"]: r["license"] for r in
             licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: "GPL-2.0", 2: "GPL-2.0", 3: "GPL-3.0", 4: "GPL-2.0", 5: "GPL-3.0", 6: "GPL-3.0", 7: "Apache-2.0", 8: "LGPL-3.0", 9: None}


def test_pipeline_applies_every_stage(spark, tmp_path):
    draw = random.Random(6)
    words = "the and that with from this they was for are".split() + [f"word{i}" for i in range(300)]
    prose = lambda n=80: " ".join(draw.choices(words, k=n))
    leaked, copied = prose(12), prose()
    rows = [(i, prose(), "en", "ab"[i % 2]) for i in range(60)]
    rows += [(100, copied, "en", "a"), (101, copied, "en", "b"), (102, prose() + " " + leaked + " end", "en", "a"),
             (103, "Это русский текст о погоде и природе", None, "a"), (104, None, "en", "a"), (105, "", "en", None)]
    schema = "doc_id long, text string, lang string, source string, _text int, leaks int, row int"
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    taken = Counter(r["doc_id"] for r in mixed.collect())
    assert mixed.columns == docs.columns and mixed.filter("_text = 1 AND leaks = 2 AND row = 3").count() == sum(taken.values())
    assert set(taken) <= {*range(60), 100} and max(taken.values()) <= 2
    # half as many words again as are left after the first three stages
    sizes = {i: len(text.split()) for i, text, *_ in rows if text}
    assert sum(sizes[i] * n for i, n in taken.items()) == pytest.approx(1.5 * sum(sizes[i] for i in [*range(60), 100]), rel=0.02)
