"""Compress vectors to short codes: one entry of a small codebook for each part of a vector.

Components become integers and vectors are cut into equal parts.  Each part
position has a codebook, fitted by rounds of assigning every part to its nearest
entry and moving each entry to the mean of its parts.  All of it is integer
arithmetic, so the result doesn't depend on how the rows are spread.

Most parts keep their entry from one round to the next, and bounds show that
without computing distances.  Each part keeps the entries that were closest, in
order, with a lower bound on the distance of each, one outer bound for all
other entries, and an upper bound for its own.  Moving an entry loosens its
bounds by the way it moved.  Where the bounds leave a doubt, integer distances
decide it: first to the part's own entry, then to the closest ones, and to all
entries only if the outer bound is reached.  How many entries are kept follows
from how many the last round had to look at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import new_run_dir
from shoplake.sources.files import delete_dir

LARGEST = 1 << 13  # greatest size of a component; keeps all sums of squares within 64 bits


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between parts (rows, width) and entries (rows or 1, entries, width)."""
    return np.square(x[:, None, :] - entries).sum(2)


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


@dataclass
class Bounds:
    """What is known of the distances of some parts, all at one position.

    ``near`` holds each part's own entry and then the closest others.  ``low[:, i]`` bounds the distance of entry
    ``i + 1`` of those, and of all entries further on, from below; its last column does so for all entries not listed.
    """

    near: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def measured(cls, x: np.ndarray, entries: np.ndarray, keep: int) -> Bounds:
        """Bounds from the distances to all entries; of equal distances the lower index comes first."""
        found = distances(x, entries[None])
        order = np.argsort(found, axis=1, kind="stable")
        ranked = np.sqrt(np.take_along_axis(found, order, 1))
        beyond = np.column_stack([ranked, np.full(len(x), np.inf)])[:, 1 : keep + 2]
        return cls(order[:, : keep + 1], _up(ranked[:, 0]), _down(beyond))

    def moved(self, x: np.ndarray, entries: np.ndarray, way: np.ndarray) -> np.ndarray:
        """Find each part's entry again after entries moved by ``way``; return how many others it had to look at."""
        keep = self.near.shape[1] - 1
        self.high = _up(self.high.astype(float) + way[self.near[:, 0]])
        low = self.low.astype(float)
        low[:, :keep] -= way[self.near[:, 1:]]
        low[:, keep] -= way.max()
        self.low = np.minimum.accumulate(_down(low)[:, ::-1], axis=1)[:, ::-1]
        looked = np.zeros(len(x), np.int64)
        doubt = np.flatnonzero(self.high >= self.low[:, 0])
        self.high[doubt] = _up(np.sqrt(distances(x[doubt], entries[self.near[doubt, :1]])[:, 0]))
        doubt = doubt[self.high[doubt] >= self.low[doubt, 0]]
        looked[doubt] = (self.high[doubt, None] >= self.low[doubt]).sum(1)
        few, all_ = doubt[looked[doubt] <= keep], doubt[looked[doubt] > keep]

        listed = np.sort(self.near[few], axis=1)  # by index, so that the lower one wins a tie
        found = distances(x[few], entries[listed])
        order = np.argsort(found, axis=1, kind="stable")
        ranked = np.sqrt(np.take_along_axis(found, order, 1))
        self.near[few] = np.take_along_axis(listed, order, 1)
        self.high[few] = _up(ranked[:, 0])
        self.low[few, :keep] = np.minimum(_down(ranked[:, 1:]), self.low[few, keep:])

        fresh = Bounds.measured(x[all_], entries, keep)
        self.near[all_], self.high[all_], self.low[all_] = fresh.near, fresh.high, fresh.low
        looked[all_] = len(entries)
        return looked

    def cut(self, keep: int) -> Bounds:
        """The same with fewer entries listed."""
        return Bounds(self.near[:, : keep + 1], self.high, self.low[:, : keep + 1])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = len(values), values.size // max(1, len(values))
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width),
                                    pa.array(np.ascontiguousarray(values).reshape(-1), kind))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, carry: tuple[str, ...], scale: int) -> DataFrame:
    """``id``, ``carried`` and the vector as integers (``x``), without rows whose vector isn't whole."""
    v = F.col(vector_col)
    whole = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    small = F.forall(v, lambda c: F.abs(c) < LARGEST)
    return rows.where(v.isNotNull() & (F.size(v) > 0)).where(whole).select(
        F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry]).alias("carried"),
        F.when(small, F.transform(v, lambda c: F.floor(c.cast("double") * scale).cast("int"))).otherwise(
            F.raise_error(F.lit(f"vector components must lie within {LARGEST}")).cast("array<int>")).alias("x"))


def compress(rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (),
             parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as an integer array (part, entry, component).

    Codes have ``id``, the columns named in ``carry``, ``code`` (an entry's index for each part) and ``error``, the
    squared distance between the integer vector and what its code stands for.  A component ``c`` counts as
    ``floor(scale * c)``.  Codebooks start from the vectors with the smallest ids, ids that are null last; with fewer
    vectors than ``entries`` they are smaller.  Entries that no part uses stay as they are.

    Rows whose vector is null or empty, or holds a null, NaN or infinite component, are left out.  Rows that repeat an
    id count one by one.  An empty table gives no codes and empty codebooks.  Vectors of different lengths, or of a
    length that can't be cut into ``parts``, are an error.

    Every round is written to the shared folder before the one before it is deleted, so lost executors cost one round.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, id_col, vector_col, carry, scale)
    shortest, longest = vectors.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest or (longest or 0) % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same multiple of {parts}")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).collect()
    books = np.array([r.x for r in first], np.int64).reshape(len(first), parts, (longest or 0) // parts).transpose(1, 0, 2)
    k, width = books.shape[1:]
    moved, keep, folder = None, max(1, k // 4), new_run_dir(spark, "vector-codes")
    out = [f for f in vectors.schema if f.name != "x"]
    kept = T.StructType([*vectors.schema, T.StructField("near", T.ArrayType(T.ByteType())),
                         T.StructField("bounds", T.ArrayType(T.FloatType())), T.StructField("looked", T.IntegerType())])

    def assigned(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray | None, keep: int):
        """Integer parts, bounds at each position, and the most entries that a row had to look at for one part."""
        n = batch.num_rows
        x = _matrix(batch.column("x"), n).astype(np.int64).reshape(n, parts, -1)
        if moved is None:
            return x, [Bounds.measured(x[:, p], books[p], keep) for p in range(parts)], np.full(n, k)
        near = _matrix(batch.column("near"), n).astype(np.int64).reshape(n, parts, -1)
        low = _matrix(batch.column("bounds"), n).reshape(n, parts, -1)
        found = [Bounds(near[:, p].copy(), low[:, p, 0], low[:, p, 1:]) for p in range(parts)]
        looked = np.max([b.moved(x[:, p], books[p], moved[p]) for p, b in enumerate(found)], axis=0)
        return x, [b.cut(min(keep, b.near.shape[1] - 1)) for b in found], looked

    def assign(state: DataFrame, path: str, *now) -> DataFrame:
        shared = spark.sparkContext.broadcast(now)

        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    _, found, looked = assigned(batch, *shared.value)
                    near = np.stack([b.near for b in found], axis=1)
                    bounds = np.stack([np.column_stack([b.high, b.low]) for b in found], axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c) for c in ("id", "carried", "x")] + [
                            _lists(near.astype(np.int8), pa.int8()), _lists(bounds, pa.float32()),
                            pa.array(looked.astype(np.int32))], kept.names)

        state.mapInArrow(run, kept).write.parquet(path)
        return spark.read.schema(kept).parquet(path)

    def totals(batches):
        """Sums and counts of the parts of every entry, then how many rows looked at 0, 1, ... entries."""
        sums, looked = np.zeros((parts, k, width + 1), np.int64), np.zeros(k + 1, np.int64)
        for batch in batches:
            n = batch.num_rows
            if n:
                x = _matrix(batch.column("x"), n).astype(np.int64).reshape(n, parts, width)
                own = _matrix(batch.column("near"), n).reshape(n, parts, -1)[:, :, 0]
                for p in range(parts):
                    uses = (own[:, p, None] == np.arange(k)).astype(np.int64)
                    sums[p] += uses.T @ np.column_stack([x[:, p], np.ones(n, np.int64)])
                looked += np.bincount(batch.column("looked").to_numpy(), minlength=k + 1)
        n = np.concatenate([sums.reshape(-1), looked])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["place", "n"])

    state, last = vectors, None
    for i in range(rounds if k else 0):
        path = f"{folder}/round-{i}"
        state = assign(state, path, books, moved, keep)
        if last:
            delete_dir(last)
        last = path
        table = state.select("x", "near", "looked").mapInArrow(totals, "place bigint, n bigint").groupBy("place").agg(
            F.sum("n").alias("n")).toArrow().sort_by("place")["n"].to_numpy()
        sums, looked = table[: -(k + 1)].reshape(parts, k, width + 1), table[-(k + 1):]
        used = sums[:, :, width:] > 0
        new = np.where(used, sums[:, :, :width] // np.maximum(sums[:, :, width:], 1), books)
        moved = np.sqrt(np.square(new - books).sum(2)) * (1 + 1e-9)
        settled, books = (new == books).all(), new
        if settled:  # further rounds would change nothing
            break
        # List as many entries as were enough for 19 of 20 rows; the outer bound covers the others.
        if i:
            enough = int(np.searchsorted(np.cumsum(looked), 0.95 * looked.sum()))
            keep = min(keep, max(1, k // 8, enough))
    shared = spark.sparkContext.broadcast((books, moved, keep))

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                x, found, _ = assigned(batch, *shared.value)
                code = np.stack([b.near[:, 0] for b in found], axis=1)
                error = sum(np.square(x[:, p] - shared.value[0][p][code[:, p]]).sum(1) for p in range(parts))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("carried"),
                                                  _lists(code.astype(np.int16), pa.int16()), pa.array(error)],
                                                 ["id", "carried", "code", "error"])

    codes = state.mapInArrow(encode, T.StructType([*out, T.StructField("code", T.ArrayType(T.ShortType())),
                                                   T.StructField("error", T.LongType())]))
    return codes.select("id", *[F.col("carried")[c].alias(c) for c in carry], "code", "error"), books
