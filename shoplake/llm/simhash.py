"""Near-duplicate documents by SimHash, joined through Golay codes.

A document's fingerprint has 64 bits; documents whose fingerprints differ in at
most three bits are linked.  To find such pairs by equality joins, a fingerprint
is cut into segments A (23 bits), B (23 bits) and C (18 bits).  Every 23-bit
word lies within three bits of exactly one codeword of the binary Golay code, so
a segment can be replaced by its codeword's 12-bit index.  A segment and a copy
of it with one bit flipped meet in that index if one side also lists the indices
of all words one bit away, six at most.  Three errors over three segments leave
these cases, each with a key that both fingerprints share:

* A exact, B with at most one error:             (A, index of B)
* A exact, at least two errors in B:             (A, a half of C)
* the same two with A and B swapped
* errors in A and B only, one of them with one:  (C, index of A) or (C, index of B)
* one error in each segment:                     (index of A, index of B, a half of C)

Documents with one fingerprint are one node, so exact copies are never paired.
Fingerprints that share a key are compared in blocks of bounded size inside
tasks, which return a spanning set of links and not all pairs.
"""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import addressed_texts, in_small_lists, saved, spare_name, with_row_address
from shoplake.operators.linking import connected_components

MAX_BITS = 3
SEED = 42
GENERATOR = 0b101011100011  # of the [23, 12, 7] Golay code
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, A-Z in lower case; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle
                else iter([b" ".join(words)]))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@cache
def _nearest_index() -> np.ndarray:
    """Index of the nearest codeword for each of the 2**23 words."""
    codewords = np.zeros(1 << 12, np.uint32)
    for bit in range(12):  # sums of shifted generators
        codewords[1 << bit : 2 << bit] = codewords[: 1 << bit] ^ np.uint32(GENERATOR << bit)
    index = np.empty(1 << 23, np.uint16)
    flips = [1 << i for i in range(23)]
    errors = [0, *flips, *(a | b for a in flips for b in flips if a < b),
              *(a | b | c for a in flips for b in flips if a < b for c in flips if b < c)]
    for e in errors:
        index[codewords ^ np.uint32(e)] = np.arange(1 << 12, dtype=np.uint16)
    return index


def _indices(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The own index of each segment, and those of it and its neighbours one bit away: 24 columns with repeats."""
    near = np.concatenate([segment[None], segment[None] ^ (np.uint64(1) << np.arange(23, dtype=np.uint64))[:, None]])
    found = _nearest_index()[near].T.astype(np.uint64)
    return found[:, 0], found


def _distinct_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of ``x`` without repeats in a row."""
    s = np.sort(x, axis=1)
    new = np.ones(s.shape, bool)
    new[:, 1:] = s[:, 1:] != s[:, :-1]
    return np.nonzero(new)[0], s[new]


def join_keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the fingerprints: number of the fingerprint, key, and whether it is one of its own (not a neighbour's).

    Two fingerprints at most three bits apart share a key that is an own one of at least one of them.
    """
    a, b, c = fp & np.uint64(0x7FFFFF), (fp >> np.uint64(23)) & np.uint64(0x7FFFFF), fp >> np.uint64(46)
    halves = (c & np.uint64(0x1FF), (c >> np.uint64(9)) | np.uint64(0x200))  # told apart by a bit
    (own_a, near_a), (own_b, near_b) = _indices(a), _indices(b)
    every = np.arange(len(fp))
    rows, keys, own = [], [], []

    def add(family: int, row: np.ndarray, key: np.ndarray, is_own: np.ndarray) -> None:
        rows.append(row)
        keys.append((key << np.uint64(4)) | np.uint64(family))
        own.append(is_own)

    for family, exact in ((0, a), (1, b)):
        for half in halves:
            add(family, every, (exact << np.uint64(10)) | half, np.ones(len(fp), bool))
    row_a, index_a = _distinct_rows(near_a)
    row_b, index_b = _distinct_rows(near_b)
    is_a, is_b = index_a == own_a[row_a], index_b == own_b[row_b]
    add(2, row_b, (a[row_b] << np.uint64(12)) | index_b, is_b)
    add(3, row_a, (b[row_a] << np.uint64(12)) | index_a, is_a)
    add(4, row_b, (c[row_b] << np.uint64(12)) | index_b, is_b)
    add(5, row_a, (c[row_a] << np.uint64(12)) | index_a, is_a)
    # Every index of A with every index of B of the same fingerprint.
    n_b = np.bincount(row_b, minlength=len(fp))
    first_b = np.cumsum(n_b) - n_b
    times = n_b[row_a]
    left = np.repeat(np.arange(len(row_a)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first_b[row_a[left]]
    both = (index_a[left] << np.uint64(12)) | index_b[right]
    for half in halves:
        add(6, row_a[left], (both << np.uint64(10)) | half[row_a[left]], is_a[left] & is_b[right])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


def spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect whatever pairs of at most ``max_bits`` bits apart connect, among all given fingerprints."""
    rest, links = np.union1d(left, right), []
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            todo += list(rest[near])
            links += [(int(at), int(x)) for x in rest[near]]
            rest = rest[~near]
    return links


def links(fingerprints: DataFrame, *, max_bits: int = MAX_BITS, block: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``fp``, long) that connect all near ones."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")

    def keyed(batches):
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(fps), 4096):
                some = fps[i : i + 4096]
                row, key, own = join_keys(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(some[row]), pa.array(own)], ["key", "fp", "own"])

    def compared(batches):
        for batch in batches:
            found = []
            for left, right in zip(batch.column(0), batch.column(1)):
                found += spanning_links(np.array(left.values).view(np.uint64), np.array(right.values).view(np.uint64),
                                        max_bits)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keys = fingerprints.select("fp").mapInArrow(keyed, "key bigint, fp bigint, own boolean")
    # A key matters if several fingerprints have it, one of them as its own.
    same = Window.partitionBy("key")
    shared = keys.withColumns({"n": F.count(F.lit(1)).over(same), "any_own": F.max("own").over(same)}).where(
        "n > 1 AND any_own")
    blocks = saved(shared.withColumn("block", F.floor(
        (F.row_number().over(same.orderBy("fp")) - 1) / block)).groupBy("key", "block").agg(
            F.sort_array(F.collect_list("fp")).alias("fps"), F.max("n").alias("n")))
    # Many keys hold the same fingerprints; each set is compared once.
    small = blocks.where(F.col("n") <= block).select(F.col("fps").alias("x"), F.col("fps").alias("y")).distinct()
    large = blocks.where(F.col("n") > block)
    crossed = large.alias("l").join(large.alias("r"), "key").where("l.block <= r.block").select(
        F.col("l.fps").alias("x"), F.col("r.fps").alias("y")).repartition("x", "y").distinct()
    return small.unionByName(crossed).mapInArrow(compared, "a bigint, b bigint").distinct()


def fingerprints(rows: DataFrame, shingle: int = 3) -> DataFrame:
    """``id``, ``address`` and fingerprint ``fp`` (a long with the same bits) of rows that also have a ``text``."""
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle) for texts in in_small_lists(batch.column(1)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["id", "address", "fp"])

    return rows.select("id", "text", "address").mapInArrow(run, f"id {id_type}, address string, fp bigint")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = MAX_BITS, address_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``address``, ``fp``, ``component_id`` and ``first``.

    ``component_id`` is the smallest id that links reach, directly or over others; null only if no such row has an id.
    ``first`` is true for one row of each component, one with that id.  A null text counts as empty; texts without
    words share fingerprint 0, which is linked like any other.  ``address_col`` names a column of row addresses, if
    ``docs`` has one.
    """
    rows = saved(fingerprints(addressed_texts(docs, id_col, text_col, address_col), shingle))
    least = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "address")).alias("least")
    nodes = saved(rows.groupBy("fp").agg(least))
    found = saved(links(nodes, max_bits=max_bits))
    # The component helper joins nodes through keys: each link is a key of its two ends.
    ends = found.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("key"))
    linked = connected_components(ends).withColumnRenamed("node", "fp")
    placed = nodes.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = placed.groupBy("component").agg(F.min("least").alias("least"))
    classes = placed.select("fp", "component").join(firsts, "component").select("fp", "least")
    return rows.join(classes, "fp").select(
        "id", "address", "fp", F.col("least")["id"].alias("component_id"),
        (F.col("address") == F.col("least")["address"]).alias("first"))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that are the first of their component, with all their columns."""
    at = spare_name(docs, "_address")
    docs = with_row_address(docs, at)
    first = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle=shingle, max_bits=max_bits,
                            address_col=at).where("first").select(F.col("address").alias(at))
    return docs.join(first, at, "left_semi").drop(at)
