"""Find stretches where a text repeats itself over and over, and collapse them.

A *run* is a stretch of words that repeats with some period, at least a few
times and for at least so many words, and can't be extended.  Texts are
compressed first: Re-Pair replaces the most frequent pair of neighbouring words
by a new symbol, then pairs of symbols, until no pair occurs twice.  Every run
that isn't inside one symbol crosses the border between two, so borders are the
only places to look at, and the border inside a symbol is looked at once,
however often the symbol occurs.  What is found there is carried over to all
places where the symbol stands, and stretches that lie within a longer one of
the same period are dropped.

Many texts are compressed together, which makes passages that they share one
symbol.  Symbols never reach across texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import in_small_lists

WORDS = 1 << 19  # words of texts compressed together; a longer text is compressed alone


@dataclass
class Grammar:
    """Symbols from ``first`` on stand for ``left`` and ``right``; those below are words."""

    first: int
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray  # words that a symbol stands for, for words too
    seen_at: np.ndarray  # one place of each symbol, 0 for words
    rounds: list[int]  # first symbol of each round; a symbol's parts are from earlier rounds
    symbols: np.ndarray  # the texts in symbols
    place: np.ndarray  # and where each begins


def re_pair(words: np.ndarray, starts: np.ndarray) -> Grammar:
    """Compress texts of word ids, one after the other; ``starts`` marks the first word of each.

    Each round replaces every pair that is more frequent than the pairs it overlaps, so that equal stretches are
    replaced alike, up to their ends.
    """
    first = next_ = int(words.max(initial=-1)) + 1
    symbols, place = words.astype(np.int64), np.arange(len(words))
    left, right, size, seen_at, rounds = [], [], [np.ones(first, np.int64)], [np.zeros(first, np.int64)], []
    sizes = size[0]
    may_repeat = ~starts[1:]
    while True:
        at = np.flatnonzero(may_repeat)
        pair = symbols[at] * next_ + symbols[at + 1]
        distinct, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        again = count[which] > 1
        at, which = at[again], which[again]
        if not len(at):
            break
        # Distinct ranks by frequency; ties in an order that has nothing to do with the text's.
        rank = np.empty(len(distinct), np.int64)
        rank[np.lexsort((distinct.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), count))] = np.arange(1, len(distinct) + 1)
        power = np.zeros(len(symbols) + 1, np.int64)  # of the pair that begins at a symbol, after one in front
        power[at + 1] = rank[which]
        # In a stretch of one symbol every pair is the same; there, every other one is taken.
        edge = np.flatnonzero(np.diff(power, prepend=-1))
        run = np.repeat(np.arange(len(edge)), np.diff(edge, append=len(power)))
        of_run = power[edge]
        wins = (of_run > np.append(-1, of_run[:-1])) & (of_run > np.append(of_run[1:], -1)) & (of_run > 0)
        taken = np.flatnonzero(wins[run] & ((np.arange(len(power)) - edge[run]) % 2 == 0)) - 1

        pair, where, back = np.unique(symbols[taken] * next_ + symbols[taken + 1], return_index=True, return_inverse=True)
        a, b = pair // next_, pair % next_
        left.append(a)
        right.append(b)
        size.append(sizes[a] + sizes[b])
        seen_at.append(place[taken[where]])
        sizes = np.concatenate([sizes, size[-1]])
        rounds.append(next_)
        repeats = np.zeros(len(symbols), bool)
        repeats[at] = True
        new = np.zeros(len(symbols), bool)
        new[taken] = True
        symbols[taken] = next_ + back
        next_ += len(pair)
        stays = np.ones(len(symbols), bool)
        stays[taken + 1] = False
        symbols, place, repeats, new = symbols[stays], place[stays], repeats[stays], new[stays]
        may_repeat = (repeats[:-1] | new[:-1] | new[1:]) & ~starts[place[1:]]
    none = [np.zeros(0, np.int64)]
    return Grammar(first, np.concatenate(left or none), np.concatenate(right or none), sizes, np.concatenate(seen_at),
                   rounds, symbols, place)


def _agree(x: np.ndarray, a: int, b: int, most: int) -> int:
    """How many values from ``a`` on equal those from ``b`` on, up to ``most``."""
    n, step = 0, 64
    while n < most:
        step = min(2 * step, most - n)
        differ = x[a + n : a + n + step] != x[b + n : b + n + step]
        if differ.any():
            return n + int(differ.argmax())
        n += step
    return n


def runs_after(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, least: int,
               times: int) -> np.ndarray:
    """Runs around the borders ``at`` that have at least half their words after it: rows (border, start, end, period).

    Only words from ``low`` to ``high`` of each border count.  At least half of ``least`` words, and of ``times``
    periods, come after the border, so some words must follow it that also follow one period later.  The shortest such
    stretch leads to the few periods worth trying.
    """
    def need(period):
        return np.maximum(-(-least // 2) - period, -(-(times - 2) * period // 2))

    reverse, width = words[::-1], int(need(np.arange(1, least + 1)).min())
    grams = words.astype(np.uint64)
    for _ in range(width - 1):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[-len(grams) + 1 :].astype(np.uint64)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams, kind="stable")
    ranked, rank = grams[order], np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))

    number = np.flatnonzero((high - low >= least) & (high - at >= -(-least // 2)))
    spot, found = rank[at[number]], []
    skip = np.zeros((len(at), 2), np.int64)  # periods that a shorter one rules out
    while len(number):
        spot += 1
        inside = spot < len(order)
        number, spot = number[inside], spot[inside]
        m = at[number]
        period = order[spot] - m
        going = (ranked[spot] == grams[m]) & (times * period <= high[number] - low[number]) & (
            times * period <= 2 * (high[number] - m))
        number, spot, m, period = number[going], spot[going], m[going], period[going]
        known = (period >= skip[number, 0]) & (period <= skip[number, 1])
        for i in np.flatnonzero(known):
            end = np.searchsorted(ranked, ranked[spot[i]], "right")
            spot[i] += np.searchsorted(order[spot[i] : end], m[i] + skip[number[i], 1], "right") - 1
        last = m + need(period) - width
        last_again = np.minimum(last + period, len(grams) - 1)
        for i in np.flatnonzero(~known & (grams[last] == grams[last_again])):
            k, a, q = number[i], int(m[i]), int(period[i])
            end = a + q + _agree(words, a, a + q, int(high[k]) - a - q)
            n = len(words)
            start = a - _agree(reverse, n - a, n - a - q, a - int(low[k]))
            if end - start >= max(least, times * q) and end - a >= a - start:
                found.append((k, start, end, q))
            # Two periods can't both hold over as many words as they have together, unless they repeat a common one.
            if end - a - q > skip[k, 1]:
                skip[k] = 2 * q, end - a - q
    return np.array(found, np.int64).reshape(-1, 4)


def runs_across(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, least: int,
                times: int) -> np.ndarray:
    """Runs around borders, whichever side has more of them: rows (border, start, end, period)."""
    after, n = runs_after(words, at, low, high, least, times), len(words)
    before = runs_after(words[::-1], n - at, n - high, n - low, least, times)
    before[:, 1:3] = n - before[:, 2:0:-1]
    return np.concatenate([after, before])


def find_runs(words: np.ndarray, starts: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs of texts of word ids, as rows (start, end, period) sorted by start and period.

    A run has at least ``least`` words and ``times`` periods; ``starts`` marks the first word of each text.
    """
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    g = re_pair(words, starts)
    # Borders inside symbols, then those between the symbols of a text.
    large = np.flatnonzero(g.size >= least)
    large = large[large >= g.first]
    text_ends = np.append(np.flatnonzero(starts), len(words))
    between = g.place[1:][~starts[g.place[1:]]]
    text = np.searchsorted(text_ends, between, "right")
    low, high = g.seen_at[large], g.seen_at[large] + g.size[large]
    found = runs_across(words, np.append(low + g.size[g.left[large - g.first]], between),
                        np.append(low, text_ends[text - 1]), np.append(high, text_ends[text]), least, times)
    inner, runs = found[found[:, 0] < len(large)], [found[found[:, 0] >= len(large)][:, 1:]]
    inner[:, 1:3] -= low[inner[:, 0], None]
    inner[:, 0] = large[inner[:, 0]]
    inner = inner[np.argsort(inner[:, 0], kind="stable")]

    # Down from the texts to every place of a symbol that has runs somewhere inside.
    has = np.zeros(len(g.size), bool)
    has[inner[:, 0]] = True
    for a, b in zip(g.rounds, [*g.rounds[1:], len(has)]):
        has[a:b] |= has[g.left[a - g.first : b - g.first]] | has[g.right[a - g.first : b - g.first]]
    symbol, place = g.symbols[has[g.symbols]], g.place[has[g.symbols]]
    while len(symbol):
        first = np.searchsorted(inner[:, 0], symbol)
        n = np.searchsorted(inner[:, 0], symbol, "right") - first
        rows = inner[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())][:, 1:]
        rows[:, :2] += np.repeat(place, n)[:, None]
        runs.append(rows)
        a, b = g.left[symbol - g.first], g.right[symbol - g.first]
        symbol, place = np.append(a, b), np.append(place, place + g.size[a])
        symbol, place = symbol[has[symbol]], place[has[symbol]]

    runs = np.concatenate(runs)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + np.searchsorted(np.unique(runs[:, 2]), runs[:, 2]) * (len(words) + 1)
    runs = runs[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts_together(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of successive texts, in lists of about :data:`WORDS` words."""
    held, n = [], 0
    for some in in_small_lists(texts):
        for text in some:
            ws = (text or "").encode("utf-8", "surrogatepass").split()
            if held and n + len(ws) > WORDS:
                yield held
                held, n = [], 0
            held.append(ws)
            n += len(ws)
    if held:
        yield held


def collapse_texts(texts: list[list[bytes]], least: int, times: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and each text without the repetitions of its runs."""
    every = [w for ws in texts for w in ws]
    ids = dict.fromkeys(every)
    for i, w in enumerate(ids):
        ids[w] = i
    first = np.cumsum([0, *map(len, texts)])
    starts = np.zeros(len(every) + 1, bool)
    starts[first] = True
    runs = find_runs(np.fromiter(map(ids.__getitem__, every), np.int64, len(every)), starts[:-1], least, times)
    change = np.zeros(len(every) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    stays = np.cumsum(change) == 0
    cuts = np.searchsorted(runs[:, 0], first)
    found, collapsed = [], []
    for ws, at, a, b in zip(texts, first.tolist(), cuts, cuts[1:]):
        found.append([{"start": s - at, "length": e - s, "period": q} for s, e, q in runs[a:b].tolist()])
        collapsed.append(b" ".join(compress(ws, stays[at : at + len(ws)]) if a < b else ws))
    return found, collapsed


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                  times: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    ``runs`` is an array of (start, length, period), counted in words from 0, by start and then period.  ``collapsed``
    is the text with one space between words, where of each run only the first period is left.  A null text counts as
    empty.  Runs may overlap and lie within each other if their periods differ.
    """
    if times < 3:
        raise ValueError("runs must repeat three times at least")
    id_type = docs.schema[id_col].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for batch in batches:
            done = 0
            for texts in _texts_together(batch.column(1)):
                found, collapsed = collapse_texts(texts, least, times)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(found, pa.list_(run)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
                done += len(texts)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    ).withColumnRenamed("id", id_col)
