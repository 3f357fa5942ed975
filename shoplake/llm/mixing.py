"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / size`` times.
The expected copies are summed up along the source's documents, one random
offset is added, and a document is emitted once for each whole number its
stretch of the sum crosses.  Documents are lined up by size, so that the words
taken come close to the target, not only the number of documents.

No task sees a whole source: documents fall into small cells, only the cells'
counts are summed up in order, and ranks are counted within a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import saved, spare_name, with_row_address, words


def targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Each source's share of all words: ``key``, ``source_size``, ``target``.

    Sources in order of ``key`` get the weights in turn.  A target stops at ``max_repeat`` times the source's size,
    and what is left over is shared again by weight.  That is a water level: targets are ``least(cap, level *
    weight)``, and the level is the greatest that any choice of the lowest sources as full ones gives.  ``sizes`` has
    one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights)))
    s = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "cap", max_repeat * F.col("source_size"))
    whole = Window.partitionBy()
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("cap").over(fullest), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))
    s = s.withColumn("level", (F.sum("source_size").over(whole) - full) / open_weight)
    return s.select("key", "source_size", F.least("cap", F.max("level").over(whole) * F.col("weight")).alias("target"))


def _size_class(size: Column) -> Column:
    """Sizes within a few percent of each other."""
    return F.floor(F.log1p(size) * 25)


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0, seed: int = 7, cells: int = 64,
        keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Size is the number of words, 0 for a null text.  A null source is a source of its own, the last one.  The same
    table and seed give the same copies; rows that repeat an id are sampled one by one.  The columns of ``docs`` named
    in ``keep`` come along, and put rows in order that have the same size and id.
    """
    source = F.col(source_col).cast("string")
    rows = saved(docs.select(
        F.col(id_col).alias("id"), source.alias("source"),
        F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source)).alias("key"),
        F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("size"), *keep,
    ).withColumns({"class": _size_class(F.col("size")), "cell": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells))}))
    goal = targets(rows.groupBy("key").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    counts = rows.groupBy("key", "class", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("key").orderBy("class", "cell").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("key", "class", "cell", before.alias("start")).join(goal, "key")
    within = Window.partitionBy("key", "class", "cell").orderBy("size", "id", *keep)
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["key", "class", "cell"])
    # A multiple of 1/4096, so that sums with whole numbers stay exact.
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(4096)) / 4096.0
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def crossed(place: Column) -> Column:
        return F.floor(place * expected + offset)

    place = F.col("start") + F.col("rank")
    return ranked.select("id", "source", "size", "source_size", "target",
                         (crossed(place + 1) - crossed(place)).cast("long").alias("copies"), *keep)


def repeat_to_targets(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` says, also where rows share an id or have none."""
    at = spare_name(docs, "_address")
    docs = with_row_address(docs, at)
    copy = spare_name(docs, "_copy")
    copies = mix(docs, keep=(at,), **options).where("copies > 0").select(
        at, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias(copy))
    return docs.join(copies, at).drop(at, copy)
