"""Find benchmark passages in documents, so that a model isn't trained on what it is tested with.

A passage is a window of some words in a row of a benchmark item; an item with
fewer words is one window.  Finding all places where a window stands is a set
join: windows and documents are sets of shingles, and a document must contain
all shingles of a window.  It then contains the window's rarest shingle too, so
only that one is joined.  Its place in both texts says where the window would
begin; if there is room for it there, its words are compared one by one.

All of this is built-in functions: texts are cut into words and shingles inside
the JVM, and only places whose shingle occurs in some item leave their task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import bind, saved, stored, with_row_address

SHINGLE = 3
#: Everything in ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), LETTERS.upper(), LETTERS)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``item`` and ``window`` (an array of words) for every window of every item."""
    ws = items.select(F.col(id_col).cast("string").alias("item"), plain_words(F.col(text_col)).alias("ws")).where("size(ws) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("ws") - size + 1))
    return ws.select("item", "ws", F.explode(starts).alias("at")).select("item", F.slice("ws", "at", size).alias("window"))


def shingles(rows: DataFrame, ws: str, sizes: list[int], *keep: str) -> DataFrame:
    """The columns ``keep``, and ``at`` and ``shingle`` (a hash) for each run of as many words of ``ws`` as ``sizes`` says."""
    n = F.greatest(F.size(ws), F.lit(1))
    following = F.arrays_zip(*[F.slice(ws, i + 1, n).alias(f"w{i}") for i in range(max(sizes))])
    placed = rows.select(*keep, F.posexplode(following).alias("at", "w"))
    runs = [placed.where(F.col("w")[f"w{s - 1}"].isNotNull()).select(
        *keep, "at", F.xxhash64(*[F.col("w")[f"w{i}"] for i in range(s)]).alias("shingle")) for s in sizes]
    return reduce(DataFrame.unionByName, runs)


def covered(spans: Column) -> Column:
    """How many words lie in any of the spans, an array of (start, end)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["n"])


def find_overlap(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", size: int = 10) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words that lie in some place where a window of an item stands, and ``items`` has the ids of
    all such items as text, sorted.  Null texts, and texts of white space and punctuation alone, have no words; such
    items are found nowhere.  Rows that repeat an id are looked at one by one.  Items that share an id count as one;
    an item without an id still marks words, but isn't listed.
    """
    docs = with_row_address(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "address")
    members = saved(windows(items, item_id_col, item_text_col, size).distinct())
    known = saved(members.select("window").distinct().withColumn("nr", F.monotonically_increasing_id()))
    sizes = [r[0] for r in known.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]  # at most SHINGLE
    parts = saved(reduce(DataFrame.unionByName, [
        shingles(known.where(F.least(F.size("window"), F.lit(SHINGLE)) == s), "window", [s], "nr") for s in sizes]
    )) if sizes else known.select("nr", F.lit(0).alias("at"), F.col("nr").alias("shingle"))

    texts = docs.select("address", plain_words(F.col("text")).alias("ws")).withColumn("n", F.size("ws"))
    places = stored(shingles(texts, "ws", sizes or [SHINGLE], "address", "n").join(
        parts.select("shingle").distinct(), "shingle"), "shingles")
    # A shingle that stands in no document rules its windows out; of the others the rarest stands for the window.
    often = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    n_parts = F.size("window") - F.least(F.size("window"), F.lit(SHINGLE)) + 1
    rarest = parts.join(often, "shingle").groupBy("nr").agg(
        F.count(F.lit(1)).alias("present"), F.min(F.struct("often", "shingle", "at")).alias("r"))
    keys = saved(rarest.join(known, "nr").where(F.col("present") == n_parts).select(
        F.col("r")["shingle"].alias("shingle"), F.col("r")["at"].alias("offset"), "nr", "window"))
    start = F.col("at") - F.col("offset")
    fitting = places.join(keys, "shingle").where((start >= 0) & (start + F.size("window") <= F.col("n")))
    candidates = stored(fitting.groupBy("address").agg(
        F.collect_list(F.struct(start.alias("start"), "nr", "window")).alias("candidates")), "overlap")

    def stands(ws: Column) -> Column:
        found = F.filter("candidates", lambda c: F.slice(ws, c["start"] + 1, F.size(c["window"])) == c["window"])
        return F.struct(F.size(ws).cast("long").alias("n_words"), F.transform(found, lambda c: F.struct(
            c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end"), c["nr"].alias("nr"))).alias("spans"))

    seen = saved(docs.join(candidates, "address", "left").select(
        "id", "address", bind(plain_words(F.col("text")), stands).alias("s")).select(
            "id", "address", "s.n_words", F.coalesce(covered(F.col("s.spans")), F.lit(0)).cast("long").alias("n_hit"),
            F.array_distinct(F.transform("s.spans", lambda s: s["nr"])).alias("nrs")))
    named = members.join(known, "window").select("nr", "item")
    listed = seen.select("address", F.explode("nrs").alias("nr")).join(named, "nr").groupBy("address").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    return seen.join(listed, "address", "left").select(
        "id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
