"""A word bigram model with interpolated modified Kneser-Ney smoothing, for scoring how usual a text is.

Spark counts words and pairs of words over the whole training corpus.  The
model lies in a folder that all workers can reach, as sorted arrays of hashed
words and word pairs, cut into shards.  Workers map the shards into memory and
look up whole batches of sorted keys, so a worker holds only the pages it
touches, whatever the size of the model.

A text is read as its words (A-Z in lower case) and one end token, which also
stands before the first word.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import in_small_lists
from shoplake.session import new_run_dir

SEGMENT = 1 << 22  # characters split into words at once
TOKENS = 1 << 21  # tokens looked up or counted at once
SPACE = re.compile(r"[\x20\x09-\x0D]")
END = xxhash.xxh64_intdigest(b"") >> 1  # no word is empty


def hashed_words(text: str | None) -> np.ndarray:
    """63-bit hashes of a text's words and the end token."""
    found, at, text = [], 0, text or ""
    while at < len(text):
        cut = SPACE.search(text, at + SEGMENT)
        to = cut.start() if cut else len(text)
        words = text[at:to].encode("utf-8", "surrogatepass").lower().split()
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(1))
        at = to
    return np.concatenate([*found, np.array([END], np.uint64)]).astype(np.int64)


def token_batches(texts: pa.Array) -> Iterator[tuple[list[int], np.ndarray]]:
    """Token counts of successive texts, and the hashes of all their tokens, in parts of about :data:`TOKENS`."""
    sizes, tokens, n = [], [], 0
    for some in in_small_lists(texts):
        for text in some:
            tokens.append(hashed_words(text))
            sizes.append(len(tokens[-1]))
            n += sizes[-1]
            if n >= TOKENS:
                yield sizes, np.concatenate(tokens)
                sizes, tokens, n = [], [], 0
    if sizes:
        yield sizes, np.concatenate(tokens)


def mounted(folder: str) -> str:
    """The path under which workers open a shared folder."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, so its folder must be mounted, not {folder}")
    return unquote(url.path)


def _write(path: str, array: np.ndarray) -> None:
    """Write an array so that a repeated or lost task never leaves half a file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


def _shard_groups(batches, *columns: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns of each shard, whole, from batches sorted by shard."""
    shard, held = None, []
    for batch in batches:
        arrays = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", *columns)]
        edges = [0, *(np.flatnonzero(np.diff(arrays[0])) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and arrays[0][a] != shard:
                yield shard, [np.concatenate(c) for c in zip(*held)]
                held = []
            shard = int(arrays[0][a])
            held.append([x[a:b] for x in arrays[1:]])
    if held:
        yield shard, [np.concatenate(c) for c in zip(*held)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys occur 1 to 4 times.

    Corpora too small or odd for the estimate get values within its usual range.
    """
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    estimate = [k - (k + 1) * y * after / n if n else 0.5 * k for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.1 * k), 0.9 * k) for k, d in enumerate(estimate, 1))])


@dataclass(frozen=True)
class NgramModel:
    """What the driver keeps of a model; the arrays lie in ``path``."""

    path: str
    word_bits: int  # shards of words are the highest bits of the hash
    pair_bits: int
    stride: int  # word id = shard * stride + position in the shard
    n_tokens: int = 0
    n_words: int = 0
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    n_pairs: int = 0
    word_rest: float = 1.0  # share of the words' probability that is spread evenly

    def pair_shard(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.pair_bits)).astype(np.int64)

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of sorted distinct hashes, -1 for unknown words."""
        return _lookup(self.path, "words", hashes, hashes >> (63 - self.word_bits), self.stride)

    def pair_keys(self, tokens: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of the tokens, and of the token before each, an end token before each text."""
        distinct, back = np.unique(np.append(tokens, END), return_inverse=True)
        ids = self.word_ids(distinct)[back]
        ids, end = ids[:-1], ids[-1]
        before = np.concatenate([[end], ids[:-1]])
        before[np.cumsum([0, *sizes[:-1]])] = end
        return ids, before


@cache
def _array(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _lookup(path: str, name: str, keys: np.ndarray, shards: np.ndarray, stride: int) -> np.ndarray:
    """``shard * stride + position`` of each key in its shard's sorted array, -1 where it is missing.

    Keys must be sorted within a shard, which makes neighbouring searches touch the same pages.
    """
    found = np.full(len(keys), -1, np.int64)
    order = np.argsort(shards, kind="stable")
    edges = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        rows = order[a:b]
        shard = int(shards[rows[0]])
        array = _array(f"{path}/{name}-{shard}.npy")
        if array is not None:
            at = np.searchsorted(array, keys[rows])
            here = array[np.minimum(at, len(array) - 1)] == keys[rows]
            found[rows[here]] = shard * stride + at[here]
    return found


def train(texts: DataFrame, *, text_col: str = "text", folder: str | None = None) -> NgramModel:
    """Count the texts and write the model to ``folder``, a new one in the shared folder by default.

    A null text counts as empty and adds one end token.  There are about as many shards as shuffle partitions.
    """
    spark = texts.sparkSession
    path = mounted(folder or new_run_dir(spark, "ngrams"))
    os.makedirs(path, exist_ok=True)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions - 1).bit_length())
    texts = texts.select(F.col(text_col).alias("text"))
    words = _train_words(texts, path, bits, partitions)
    if words[0] << bits > 1 << 31:
        raise ValueError(f"{words[2]} distinct words are too many: two word ids must fit into one key")
    model = _train_pairs(texts, NgramModel(path, bits, bits + 2, *words), partitions)
    return model


def _train_words(texts: DataFrame, path: str, bits: int, partitions: int) -> tuple[int, int, int]:
    """Write each shard's sorted hashes and counts; return the stride, tokens and distinct words."""
    def count(batches):
        for batch in batches:
            for _, tokens in token_batches(batch.column(0)):
                word, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n.astype(np.int64))], ["word", "n"])

    def write(batches):
        for shard, (word, n) in _shard_groups(batches, "word", "n"):
            _write(f"{path}/words-{shard}.npy", word)
            _write(f"{path}/counts-{shard}.npy", n)
            yield pa.RecordBatch.from_pylist([{"size": len(word), "tokens": int(n.sum())}])

    counted = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    shards = counted.withColumn("shard", F.shiftright("word", 63 - bits)).repartition(partitions, "shard")
    r = shards.sortWithinPartitions("shard", "word").mapInArrow(write, "size bigint, tokens bigint").agg(
        F.max("size"), F.sum("tokens"), F.sum("size")).first()
    return r[0] or 1, r[1] or 0, r[2] or 0


def _train_pairs(texts: DataFrame, model: NgramModel, partitions: int) -> NgramModel:
    """Write each shard's sorted pairs and counts, then what each word needs as a context and as a follower."""
    path, stride = model.path, model.stride
    facts = ("one", "two", "three", "four", "more", "before")

    def count(batches):
        for batch in batches:
            for sizes, tokens in token_batches(batch.column(0)):
                ids, before = model.pair_keys(tokens, sizes)
                key, n = np.unique((before << 32) | ids, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.pair_shard(key)), pa.array(key), pa.array(n.astype(np.int64))], ["shard", "key", "n"])

    def write(batches):
        for shard, (key, n) in _shard_groups(batches, "key", "n"):
            first = np.flatnonzero(np.diff(key, prepend=-1))
            key, n = key[first], np.add.reduceat(n, first)
            _write(f"{path}/pairs-{shard}.npy", key)
            _write(f"{path}/pair_counts-{shard}.npy", n.astype(np.uint32 if n.max() < 1 << 32 else np.int64))
            context = np.flatnonzero(np.diff(key >> 32, prepend=-1))
            times = [np.add.reduceat((n == k).astype(np.int64), context) for k in (1, 2, 3, 4)]
            times.append(np.add.reduceat((n > 4).astype(np.int64), context))
            word, before = np.unique(key & 0xFFFFFFFF, return_counts=True)
            none = np.zeros(len(word), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in [(key[context] >> 32, word), *[(t, none) for t in times],
                                                       (np.zeros(len(context), np.int64), before)]], ["id", *facts])

    pairs = texts.mapInArrow(count, "shard bigint, key bigint, n bigint").repartition(partitions, "shard")
    kinds = ", ".join(f"{c} bigint" for c in facts)
    words = pairs.sortWithinPartitions("shard", "key").mapInArrow(write, f"id bigint, {kinds}").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in facts]).withColumn("shard", F.floor(F.col("id") / stride))

    def keep(batches):  # by word, in the order of the shard's words
        for shard, (word, *columns) in _shard_groups(batches, "id", *facts):
            table = np.zeros((len(_array(f"{path}/words-{shard}.npy")), 4), np.int64)
            one, two, three, four, more, before = columns
            table[word - shard * stride] = np.stack([one, two, three + four + more, before], axis=1)
            _write(f"{path}/facts-{shard}.npy", table)
            yield pa.RecordBatch.from_pylist([
                {f: int(c.sum()) for f, c in zip(facts, columns)} | {f"before{k}": int((before == k).sum()) for k in (1, 2, 3, 4)}])

    sums = (*facts, *(f"before{k}" for k in (1, 2, 3, 4)))
    r = words.repartition(partitions, "shard").sortWithinPartitions("shard", "id").mapInArrow(
        keep, ", ".join(f"{c} bigint" for c in sums)).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).first()
    low = discounts(r.before1, r.before2, r.before3, r.before4)
    often = model.n_words - r.before1 - r.before2
    rest = (low[1] * r.before1 + low[2] * r.before2 + low[3] * often) / r.before if r.before else 1.0
    return NgramModel(path, model.word_bits, model.pair_bits, stride, model.n_tokens, model.n_words,
                      tuple(discounts(r.one, r.two, r.three, r.four)), tuple(low), r.before, rest)


def _take(path: str, name: str, ids: np.ndarray, stride: int, width: int | None = None) -> np.ndarray:
    """The entries of sharded arrays at the given ids; 0 for -1."""
    found = np.zeros(len(ids) if width is None else (len(ids), width), np.int64)
    shards = ids // stride
    order = np.argsort(shards, kind="stable")
    edges = np.flatnonzero(np.diff(shards[order], prepend=-2, append=-2))
    for a, b in zip(edges, edges[1:]):
        rows = order[a:b]
        if (shard := int(shards[rows[0]])) >= 0:
            found[rows] = _array(f"{path}/{name}-{shard}.npy")[ids[rows] - shard * stride]
    return found


def log_probabilities(model: NgramModel, tokens: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token after the one before it, and each token's count in training."""
    ids, before = model.pair_keys(tokens, sizes)
    distinct, back = np.unique(np.concatenate([ids, before]), return_inverse=True)
    count = _take(model.path, "counts", distinct, model.stride)
    fact = _take(model.path, "facts", distinct, model.stride, 4)
    low_off, off = np.array(model.word_discounts), np.array(model.pair_discounts)
    follower = fact[:, 3]
    low = (follower - low_off[np.minimum(follower, 3)]) / max(1, model.n_pairs) + model.word_rest / (model.n_words + 1)
    rest = np.where(count > 0, fact[:, :3] @ off[1:] / np.maximum(count, 1), 1.0)
    word, context = back[: len(ids)], back[len(ids) :]

    keys, at = np.unique(np.where((ids < 0) | (before < 0), -1, (before << 32) | ids), return_inverse=True)
    stride = 1 << 40
    places = _lookup(model.path, "pairs", keys, model.pair_shard(keys), stride)
    n = _take(model.path, "pair_counts", places, stride)[at]
    p = (n - off[np.minimum(n, 3)]) / np.maximum(count[context], 1) + rest[context] * low[word]
    return np.log10(p), count[word]


def score(docs: DataFrame, model: NgramModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

    ``score`` is the text's log10 probability.  ``base_score`` is the same under single words with half a count added
    to each, for comparison.  A null text is an empty one: its end token alone is scored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"]

    def run(batches):
        for batch in batches:
            done = 0
            for sizes, tokens in token_batches(batch.column(1)):
                logs, count = log_probabilities(model, tokens, sizes)
                first = np.cumsum([0, *sizes[:-1]])
                base = np.log10((count + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                total, n = np.add.reduceat(logs, first), np.array(sizes, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sizes)), pa.array(n),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.add.reduceat(base, first)), pa.array(total), pa.array(10 ** (-total / n))], names)
                done += len(sizes)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    ).withColumnRenamed("id", id_col)
