"""Numbers that describe a text's form, as Spark column expressions.

They feed the quality rules and the quality classifier.  Everything runs in
Spark's own functions; no text leaves the row it is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import bind, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capitals", "n_marks")


def repeated_window_words(ws: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text, first occurrence included.

    Windows are compared by a 64-bit hash.  Texts whose windows all differ, the usual case, need no sorting.
    """
    def hashed(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def positions(hashes):  # of windows that have an equal one, in text order
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(p):  # each window adds the words up to the next one, three at most
        return F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(ws) < 4, F.lit(0).cast("long")).otherwise(bind(hashed(ws), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(bind(positions(h), covered))))


def counts(text: Column) -> Column:
    """A struct of the counts named in :data:`COUNTS`, all long; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (see :func:`repeated_window_words`), n_lines (lines with a
    word), n_distinct_words, n_capitals (upper-case letters), n_marks (exclamation marks).
    """
    t = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of(w: Column) -> Column:
        return bind(lines, lambda ls: F.struct(*[c.cast("long").alias(n) for n, c in zip(COUNTS, (
            F.size(w), F.length(F.array_join(w, "")), F.regexp_count(t, F.lit("[#*$%&|<>]")),
            F.size(ls) - F.size(F.array_distinct(ls)), repeated_window_words(w), F.size(ls),
            F.size(F.array_distinct(w)), F.regexp_count(t, F.lit(r"\p{Lu}")), F.regexp_count(t, F.lit("!"))))]))

    return bind(words(t), of)


def with_counts(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and one column per count."""
    return docs.select(*keep, counts(F.col(text_col)).alias("_counts")).select(
        *keep, *[F.col("_counts")[n].alias(n) for n in COUNTS])
