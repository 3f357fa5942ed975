"""Quality rules whose cutoffs come with a guarantee on good documents.

Each rule compares one ratio of a text (say, symbols per word) with a cutoff.
Labelled documents decide the cutoff, separately for each stratum (say, each
language): a cutoff may be used only if an exact binomial upper bound on the
share of good documents it would reject stays within the allowed share.  The
bounds hold together for all strata, rules and cutoffs tried (Bonferroni), so
with probability ``1 - risk`` no stratum loses more than ``max_false_rejection``
of its good documents to the rules.  Where labels are too few to show that, a
rule stays off.

Everything is DataFrame operations: counts of labelled documents per stratum
and cutoff are grouped sums, and the bound is a fold over a binomial's terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import saved, spare_name, with_row_address
from shoplake.llm.text_statistics import COUNTS, with_counts


#: Ratio of each rule, in SQL over the counts of a text (a high value is bad), and the cutoffs to try.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", (0.02, 0.05, 0.1, 0.2, 0.4, 0.8)),
    "marks": ("n_marks / greatest(n_words, 1)", (0.02, 0.05, 0.1, 0.2, 0.4, 0.8)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.1, 0.2, 0.3, 0.4, 0.5, 0.6)),
}


def base_failed() -> Column:
    """Texts too short or too repetitive for any training use, whatever the labels say."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def most_rejections(n: Column, share: float, risk: float) -> Column:
    """The largest k for which k rejections among ``n`` still show, at level ``risk``, a true rate below ``share``.

    That is the largest k with P(Binomial(n, share) <= k) <= risk, and -1 if there is none; it is the same as asking
    that the Clopper-Pearson upper bound for k of n stays at or below ``share``.  The terms are added as logarithms,
    so that large ``n`` doesn't underflow.
    """
    odds = math.log(share) - math.log1p(-share)

    def step(acc: Column, i: Column) -> Column:
        term = F.when(i == 0, n * math.log1p(-share)).otherwise(acc["term"] + F.log((n - i + 1) / i) + odds)
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("total"),
                        F.when(total <= math.log(risk), i).otherwise(acc["k"]).alias("k"))

    start = F.struct(F.lit(0.0).alias("term"), F.lit(-1e300).alias("total"), F.lit(-1).cast("long").alias("k"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * share).cast("long")), start, step)["k"]


def cutoffs(good: DataFrame, max_false_rejection: float, risk: float,
            rules: dict[str, tuple[str, tuple[float, ...]]] = RULES) -> DataFrame:
    """The cutoff of every rule in every stratum, from the counts of good labelled documents.

    ``good`` has a column ``stratum`` (null is a stratum too) and the counts.  Returns ``stratum`` and a column for
    each rule, null where no cutoff is shown to be safe.
    """
    tried = [(name, i, c) for name, (_, cs) in rules.items() for i, c in enumerate(cs)]
    counted = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.expr(rules[name][0]) >= c).alias(f"{name}_{i}") for name, i, c in tried])
    n_strata = counted.count()
    allowed = counted.withColumn("allowed", most_rejections(
        F.col("n"), max_false_rejection / len(rules), risk / max(1, n_strata * len(tried))))
    return allowed.select("stratum", *[
        F.least(*[F.when(F.col(f"{name}_{i}") <= F.col("allowed"), F.lit(c)) for i, c in enumerate(cs)],
                F.lit(None).cast("double")).alias(name)
        for name, (_, cs) in rules.items()])


def judge_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality", max_false_rejection: float = 0.05,
                  risk: float = 0.05, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, the counts, ``base_failed``, ``kept`` and the rules it broke (``broken``).

    The columns ``carry`` of ``docs`` come along.

    ``labels`` has the id and a label, 1 for good documents; other labels and unknown ids don't matter.  A null text
    counts as empty and fails the base rule.  A null stratum is a stratum of its own; one without labelled documents
    has no cutoffs, so only the base rule applies.  Rows that share an id are judged each by its own text.
    """
    stats = saved(with_counts(docs.withColumn("_stratum", F.col(stratum_col).cast("string")), text_col,
                              id_col, *carry, "_stratum").withColumnRenamed("_stratum", "stratum"))
    good_ids = labels.where(F.col(label_col) == 1).select(F.col(id_col)).distinct()
    good = stats.where(~base_failed()).join(good_ids, id_col, "left_semi")
    limits = saved(cutoffs(good, max_false_rejection, risk))
    limits = limits.select(F.col("stratum").alias("_s"), F.struct(*RULES).alias("_limits"))
    broken = F.filter(F.array(*[F.when(F.expr(ratio) >= F.col("_limits")[name], F.lit(name)) for name, (ratio, _) in
                                RULES.items()]), lambda x: x.isNotNull())
    judged = stats.join(limits, stats["stratum"].eqNullSafe(limits["_s"]), "left").withColumn("broken", broken)
    return judged.select(id_col, *carry, *COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & (F.size("broken") == 0)).alias("kept"), "broken")


def drop_rejected(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    at = spare_name(docs, "_address")
    docs = with_row_address(docs, at)
    kept = judge_quality(docs, labels, id_col=id_col, carry=(at,), **options).where("kept").select(at)
    return docs.join(kept, at, "left_semi").drop(at)
