"""Benchmark passages in documents against brute force, on texts made up here."""

import random
import re
from collections import defaultdict

from shoplake.llm import benchmark_overlap


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items, size=10):
    windows = defaultdict(set)
    for item, text in items:
        ws = plain_words(text)
        for k in range(max(1, len(ws) - size + 1)) if ws else ():
            windows[tuple(ws[k : k + size])].add(item)
    rows = []
    for doc, text in docs:
        ws, hit, found = plain_words(text), set(), set()
        for n in set(map(len, windows)):
            for k in range(len(ws) - n + 1):
                if named := windows.get(tuple(ws[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= named - {None}
        rows.append((doc, len(ws), len(hit), sorted(found)))
    return sorted(rows, key=repr)


def test_overlap_equals_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["a", "the", "é", "ß2", "word", "x1", "long-er", "and"]
    items = [("a", "x1"), ("b", "Long er, AND"), (None, "ß2 é ß2"), ("d", None), ("e", " ... "), ("f", "the " * 12), ("f", "ééé"), ("g", "x1")]
    items += [(f"i{i}", " ".join(rng.choices(vocabulary[:5], k=rng.choice([9, 10, 11, 30])))) for i in range(20)]
    docs = [(1, "The THE the; " * 5), (1, "The THE the; " * 5), (None, "ß2 é ß2 é ß2"), (2, None), (3, ""), (4, "é" * 3 + "\n" + "no " * 5)]
    for i in range(40):  # passages of items, cut anywhere, between other words
        _, text = rng.choice(items[8:])
        ws = text.split()
        a = rng.randrange(len(ws) // 2)
        docs.append((10 + i, " ".join(["start"] * rng.randrange(3) + ws[a : a + rng.randrange(5, 30)] + ["end."] + rng.choices(vocabulary, k=15))))
    docs.append((99, " ".join(f"n{i}" for i in range(100_000)) + " " + items[-1][1] + " tail"))
    got = benchmark_overlap.find_overlap(spark.createDataFrame(docs, "doc_id int, text string"),
                                         spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted([(r.id, r.n_words, r.n_hit, r["items"]) for r in got], key=repr) == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], "doc_id int, text string, address string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert [tuple(r) for r in benchmark_overlap.find_overlap(docs, items.where("1 = 0")).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap.find_overlap(docs.where("1 = 0"), items).count() == 0
