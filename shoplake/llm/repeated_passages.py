"""Find and remove passages that repeat across documents.

A passage repeats if ``min_words`` or more words in a row stand at an earlier
place too, wherever in a sentence or line it starts and ends.  Words are
compared with A-Z in lower case, whatever white space is between them.  Every
window of ``min_words`` words is hashed to 128 bits, and equal digests are
grouped over the whole corpus.  The window that ranks first, by document id and
then position, stays; the others are removed.  Overlapping windows join to one
span, so a long passage is reported once, at its place in the original text.

Most windows occur once, and a first pass tells most of those apart cheaply.
Each window has an anchor, the least digest of the half windows in it.  Equal
windows have equal anchors, and neighbours mostly share theirs, so there are far
fewer anchors than windows.  Only windows whose anchor repeats are grouped.
Those with a very common anchor are first compared within many small groups of
documents, and then the first of each group with those of the others, so no task
gets all places of a passage that half the corpus has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import bind, in_small_lists, saved, stored

#: Most bits of the table of repeated anchors.  When it fills up, more windows are grouped than need be, but none is lost.
MOST_SLOTS = 1 << 28
#: An anchor with more places than this is very common.
MANY = 1000
#: Groups of documents in which the windows of very common anchors are compared first.
GROUPS = 4096


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolled(values: np.ndarray, n: int, join) -> np.ndarray:
    """``join`` over every ``n`` values in a row, each time made from the first and the last half, which may overlap."""
    if n == 1:
        return values
    half = _rolled(values, (n + 1) // 2, join)
    return join(half[: len(half) - n // 2], half[n // 2 :])


def halves(text: str | None, min_words: int) -> tuple[bytes, np.ndarray, np.ndarray] | None:
    """The text's bytes, the digests of its half windows, and each window's anchor; None if it has too few words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    words = data.split()
    if len(words) < min_words:
        return None
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    half = _rolled(digests, (min_words + 1) // 2, _combined)
    return data, half, _rolled(np.ascontiguousarray(half[:, 0]), min_words // 2 + 1, np.minimum)


def anchors(text: str | None, min_words: int) -> np.ndarray:
    """The anchors of a text's windows, once for each place where one stands."""
    if not (found := halves(text, min_words)):
        return np.empty(0, np.uint64)
    _, half, least = found
    around = np.zeros(min_words // 2, np.uint64)
    return half[half[:, 0] == _rolled(np.concatenate([around, least, around]), min_words // 2 + 1, np.maximum), 0]


def windows(text: str | None, min_words: int, slots: np.ndarray) -> np.ndarray:
    """Rows of start, end, and the two halves of the digest, for windows whose anchor is in ``slots``.

    Start and end count code points, end exclusive.
    """
    if not (found := halves(text, min_words)):
        return np.empty((0, 4), np.uint64)
    data, half, least = found
    slot = least & np.uint64(len(slots) * 64 - 1)
    at = np.flatnonzero(slots[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
    if not len(at):
        return np.empty((0, 4), np.uint64)
    chars = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (chars != 32) & ((chars < 9) | (chars > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not data.isascii():
        edges = np.concatenate([[0], np.cumsum((chars & 0xC0) != 0x80)])[edges]
    digests = _combined(half[at], half[at + min_words // 2])
    return np.column_stack([edges[2 * at].astype(np.uint64), edges[2 * (at + min_words) - 1].astype(np.uint64), digests])


def repeated_anchors(docs: DataFrame, text_col: str, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of bits, 64 to a number, where the low bits of an anchor name its bit.

    The second has the bits of very common anchors set, the first those of other repeated ones.
    """
    def run(batches):
        for batch in batches:
            for texts in in_small_lists(batch.column(0)):
                found = np.concatenate([anchors(t, min_words) for t in texts])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["anchor"])

    often = saved(docs.select(F.col(text_col).alias("text")).mapInArrow(run, "anchor bigint").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1"))
    n_slots = min(MOST_SLOTS, 1 << max(10, (16 * often.count()).bit_length()))
    slot = F.col("anchor").bitwiseAND(F.lit(n_slots - 1))
    bits = often.groupBy(slot.alias("slot")).agg(F.max("n").alias("n")).withColumn(
        "bit", F.expr("shiftleft(1L, cast(slot & 63 as int))")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
            *[F.bit_or(F.when(in_, F.col("bit")).otherwise(F.lit(0).cast("long"))) for in_ in (
                F.col("n") <= MANY, F.col("n") > MANY)]).toArrow()
    tables = np.zeros((2, n_slots // 64), np.uint64)
    for table, column in zip(tables, bits.columns[1:]):
        table[bits["at"].to_numpy()] = column.to_numpy().view(np.uint64)
    return tables[0], tables[1]


def hashed_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int, slots: np.ndarray) -> DataFrame:
    """``id``, ``start``, ``end``, ``high`` and ``low`` of every window whose anchor is in ``slots``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def run(batches):
        for batch in batches:
            n = 0
            for texts in in_small_lists(batch.column(1), 32):
                found = [windows(t, min_words, shared.value) for t in texts]
                row = np.repeat(np.arange(n, n + len(texts)), [len(f) for f in found])
                n += len(texts)
                table = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *[pa.array(np.ascontiguousarray(c)) for c in table.T]],
                    ["id", "start", "end", "high", "low"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, start bigint, end bigint, high bigint, low bigint")


def _joined(spans: Column) -> Column:
    """Sorted spans with overlapping ones merged; a merged span names the first source of its first part."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["first_id"].alias("first_id"), last["first_start"].alias("first_start"))
        return F.when((F.size(done) > 0) & (s["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
                          F.concat(done, F.array(s)))

    return bind(spans, lambda all_: F.aggregate(all_, F.slice(all_, 1, 0), add))


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 40) -> DataFrame:
    """The spans to remove: ``id``, ``start``, ``end``, and an earlier place, ``first_id``, ``first_start``.

    That place is the first of all, where the passage stays, unless very many documents have it.  Offsets count code points of the original text.  Texts that are null or shorter than ``min_words`` have no spans.
    Where a passage overlaps its own first place, as in a word said a hundred times, that place stays whole.
    Rows that repeat an id count as one document; rows without an id are left alone, since nothing could name them.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    some, many = [hashed_windows(docs, id_col, text_col, min_words, slots)
                  for slots in repeated_anchors(docs, text_col, min_words)]
    first = F.col("first")
    later = (F.col("id") != first["id"]) | (F.col("start") != first["start"])

    def ranked(windows: DataFrame, *group: str) -> DataFrame:
        same = Window.partitionBy("high", "low", *group).orderBy("id", "start")
        return windows.withColumn("first", F.first(F.struct("id", "start", "end")).over(same))

    grouped = stored(ranked(many.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))), "group"), "passages").drop("group")
    again = ranked(some).unionByName(grouped).where(later).unionByName(ranked(grouped.where(~later)).where(later))
    start = F.when(F.col("id") == first["id"], F.greatest("start", F.least(first["end"], "end"))).otherwise(F.col("start"))
    spans = again.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        start.alias("start"), "end", first["id"].alias("first_id"), first["start"].alias("first_start")))).alias("spans"))
    return spans.select("id", F.inline(_joined(F.col("spans"))))


def remove_passages(docs: DataFrame, spans: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given spans cut out of their texts; all other columns and rows stay as they are."""
    cuts = spans.groupBy(F.col("id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    t, c = F.col(text_col), F.col("_cuts")
    pieces = F.transform(c, lambda s, i: F.substring(
        t, F.coalesce(F.get(c, i - 1)["end"], F.lit(0)).cast("int") + 1,
        (s["start"] - F.coalesce(F.get(c, i - 1)["end"], F.lit(0))).cast("int")))
    rest = F.substring(t, F.element_at(c, -1)["end"].cast("int") + 1, F.length(t))
    return docs.join(cuts, docs[id_col] == cuts["_id"], "left").withColumn(
        text_col, F.when(c.isNull(), t).otherwise(F.concat(F.array_join(pieces, ""), rest))).drop("_id", "_cuts")
