"""Periodic runs against a search of every period, on random texts made up here."""

import random

import numpy as np

from shoplake.llm import periodic_runs


def brute(ws, least=24, times=3):
    """Rows (start, length, period) of all runs, by start and period."""
    found = []
    for q in range(1, len(ws) // times + 1):
        i = 0
        while i < len(ws) - q:
            j = i
            while j < len(ws) - q and ws[j] == ws[j + q]:
                j += 1
            run = ws[i : j + q]
            if len(run) >= max(least, times * q) and j > i and all(run[d:] != run[:-d] for d in range(1, q)):
                found.append((i, len(run), q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    letters, ws = "abcde"[: rng.choice([1, 2, 3, 5])], []
    while len(ws) < rng.choice([10, 60, 200]):
        unit = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 13]))
        ws += rng.choice([unit * rng.randrange(1, 9), (unit * 40)[: rng.randrange(5, 90)], ws[rng.randrange(len(ws) + 1) :][:50]])
    return ws


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one two", "x " * 23, "x " * 24, "\té " * 30, " ".join(f"w{i}" for i in range(70_000)) + " end" * 40]
    texts += [" ".join(made_up(rng)) for _ in range(150)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    rows = periodic_runs.periodic_runs(docs.coalesce(2)).collect()
    assert [r.doc_id for r in rows] == [i if i % 9 else None for i in range(len(texts))]
    for text, r in zip(texts, rows):
        ws = (text or "").split()
        want = brute(ws) if len(ws) < 1000 or "end" not in ws else [(70_000, 40, 1)]
        dropped = {w for s, n, q in want for w in range(s + q, s + n)}
        assert [tuple(run) for run in r.runs] == want
        assert r.collapsed == " ".join(w for i, w in enumerate(ws) if i not in dropped)
    assert periodic_runs.periodic_runs(docs.where("1 = 0")).count() == 0


def test_a_million_repeated_words_are_one_run():
    starts = np.arange(10**6) == 0
    for period in (1, 2, 1000):
        assert periodic_runs.find_runs(np.arange(10**6) % period, starts).tolist() == [[0, 10**6, period]]
