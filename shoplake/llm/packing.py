"""Pack tokenised documents into sequences of fixed length with little padding.

Packing works on the histogram of piece lengths, not on documents.  All
patterns of up to three lengths that fill a sequence exactly are listed; how
often to repeat each is fitted to the histogram by non-negative least squares;
the counts are rounded without using any length more often than it occurs, and
what remains is packed best fit, longest first.  The result is a plan of
bounded size.  Pieces then get their place by their rank among the pieces of
the same length, so no task sees more than its own pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import in_small_lists, saved

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: More white space in a row than tiktoken's pattern matching has room for.
LONG_SPACE = re.compile(r"\s{10000}")


@cache
def byte_level_encoder(spec: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, for the JSON text of a tokenizer.

    A byte-level BPE vocabulary without a normalizer is given to tiktoken, which finds the same ids several times
    faster.  Other tokenizers, and texts that tiktoken can't take, such as a million spaces in a row, go to the
    tokenizers library.  Special tokens in a text become their ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(spec)

    def encode_any(text: str) -> np.ndarray:
        return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")

    spec = json.loads(spec)
    cuts = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or (cuts.get("type"), cuts.get("add_prefix_space"), cuts.get("use_regex", True)) != ("ByteLevel", False, True):
        return encode_any
    # Byte-level vocabularies write each byte as one visible character: itself, or the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return encode_any(text)
        if any(s in text for s in special):
            return np.array(encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(encoding.encode_ordinary(text), "<u4")

    return encode


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences at the end, and what is left over first."""
    first = n % size or min(n, size)
    return [(0, first), *((i, size) for i in range(first, n, size))] if n else []


def tokenise(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
             end_id: int = 2, summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """The pieces of every document: ``id``, ``piece``, ``start``, ``length``, and ``ids``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read once here.  Each document ends with ``end_id``; only
    those longer than ``size`` are cut.  A null text is empty and gives one piece, the end token.  With ``summary``,
    a column of that name holds its value for each piece, and the ids themselves are left out.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    last = "summary bigint" if summary else "ids array<int>"

    def run(batches):
        encode = byte_level_encoder(spec.value)
        for batch in batches:
            done = 0
            for texts in in_small_lists(batch.column(1)):
                rows, pieces, values = [], [], []
                for i, text in enumerate(texts, done):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype(np.int32)
                    for k, (start, length) in enumerate(cut(len(ids), size)):
                        rows.append(i)
                        pieces.append((k, start, length))
                        part = ids[start : start + length]
                        values.append(summary(part) if summary else part)
                done += len(texts)
                k, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(k.astype(np.int32)),
                     pa.array(np.ascontiguousarray(start)), pa.array(np.ascontiguousarray(length)),
                     pa.array(values, pa.int64() if summary else pa.list_(pa.int32()))],
                    ["id", "piece", "start", "length", last.split()[0]])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, piece int, start bigint, length bigint, {last}")


class Pattern(NamedTuple):
    lengths: tuple[int, ...]
    repeat: int


def exact_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` with two or three of the present lengths; rows of ascending lengths, 0 for none."""
    has = np.zeros(size + 1, bool)
    has[present] = True
    a, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(size // 2 + 1), indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = size - a - b
    fine = (b > 0) & (b <= c) & (c < size) & has[b] & has[c] & (has[a] | (a == 0))
    return np.stack([a[fine], b[fine], c[fine]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that lengths occur as in the histogram.

    Accelerated projected gradient descent; each pattern touches three lengths, so a step is a few sums.
    """
    goal = histogram.astype(float).copy()
    goal[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, i], x, len(goal)) for i in range(3))
        total[0] = 0
        return total

    x = y = np.zeros(len(patterns))
    rate, t = 1 / (3 * max(1.0, used(np.ones(len(patterns))).max())), 1.0
    for _ in range(steps):
        off = used(y) - goal
        new = np.maximum(0, y - rate * off[patterns].sum(1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Patterns that use every length exactly as often as ``histogram[length]`` says; each fits into ``size``."""
    left = histogram.astype(np.int64).copy()
    found = [Pattern((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] <= 0:
                break
            lengths = tuple(int(x) for x in patterns[i] if x)
            n = min([int(np.ceil(repeats[i])), *(int(left[x]) // lengths.count(x) for x in lengths)])
            if n:
                found.append(Pattern(lengths, n))
                for x in lengths:
                    left[x] -= n
    return found + best_fit(left, size)


def best_fit(left: np.ndarray, size: int) -> list[Pattern]:
    """Best fit, longest first, for all pieces of one length at a time; sequences filled alike are one group."""
    groups: list[list[Pattern]] = [[] for _ in range(size + 1)]  # by free space
    for length in range(size, 0, -1):
        n, free = int(left[length]), length
        while n:
            while free <= size and not groups[free]:
                free += 1
            if free > size:  # none has room: new sequences, each with as many as fit
                k = min(n, size // length)
                groups[size - k * length].append(Pattern((length,) * k, n // k))
                n %= k
                free = length
                continue
            old = groups[free].pop()
            now = min(n, old.repeat)
            if old.repeat > now:
                groups[free].append(old._replace(repeat=old.repeat - now))
            groups[free - length].append(Pattern((*old.lengths, length), now))
            n -= now
            free = length
    return [p for group in groups for p in group]


def _slots(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) by length and rank: where the pieces of each length go."""
    rows, sequence, rank = [], 0, {}
    for lengths, repeat in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, rank.get(x, 0), sequence, offset))
            rank[x] = rank.get(x, 0) + repeat
            offset += x
        sequence += repeat
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, *, size: int = 1024, cells: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.  It needs ``id``, ``piece`` and ``length`` (1 to ``size``).

    Sequences are gapless from offset 0.  Pass a saved or stored table, since it is read more than once.  Rows that
    repeat an id get places of their own.
    """
    rows = pieces.withColumn("_cell", F.pmod(F.xxhash64("id", "piece"), F.lit(cells)))
    counts = saved(rows.groupBy("length", "_cell").agg(F.count(F.lit(1)).alias("n")))
    histogram = np.zeros(size + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        histogram[r["length"]] = r["n"]
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan(histogram, size)))
    names = pieces.columns

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("length", "_cell", before.alias("_start"))
    within = Window.partitionBy("length", "_cell").orderBy("id", "piece")
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_cell"]).withColumn(
        "_rank", F.col("_rank") + F.col("_start")).select(*names, "_rank")

    def run(batches):
        table = slots.value
        key = (table[:, 0] << 48) | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            slot = table[np.searchsorted(key, (length << 48) | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(np.ascontiguousarray(slot[:, 3]))],
                [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, put together from pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
