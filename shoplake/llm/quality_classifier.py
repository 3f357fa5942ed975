"""Quality scores from a sparse ensemble of rules.

Trees are grown on statistics of labelled texts.  Every path from a root to a
node is a rule, a conjunction of a few comparisons; a logistic regression with a
lasso penalty weighs the rules and drops most of them.  What is left is compiled
into one Spark column expression, so scoring whole texts needs no Python.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import saved
from shoplake.llm.text_statistics import with_counts

#: The statistics that rules compare, in SQL over the counts of a text; all are defined for texts without words.
FEATURES = {
    "length": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "line_words": "ln(1 + n_words / greatest(n_lines, 1))",
}


class Comparison(NamedTuple):
    feature: str
    above: bool  # feature > cut, else feature <= cut
    cut: float


Rule = frozenset[Comparison]


class RuleModel(NamedTuple):
    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, as an expression over columns named as in :data:`FEATURES`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether all comparisons of a rule are true."""
    result = F.lit(True)
    for c in sorted(rule):
        result = result & ((F.col(c.feature) > c.cut) if c.above else (F.col(c.feature) <= c.cut))
    return result


def paths(tree: str, names: list[str]) -> set[Rule]:
    """The rule of every node but the root, from Spark's printed form of a tree.

    Each level is indented by one more space, and reads ``If (feature 2 <= 0.5)``, then ``Else (feature 2 > 0.5)``.
    """
    found: set[Rule] = set()
    above: list[tuple[int, Comparison]] = []
    for line in tree.splitlines():
        depth, words = len(line) - len(line.lstrip()), line.strip().strip(")").split()
        if not words or words[0] not in ("If", "Else"):
            continue
        while above and above[-1][0] >= depth:
            above.pop()
        _, _, feature, sign, cut = words
        above.append((depth, Comparison(names[int(feature)], sign == ">", float(cut))))
        found.add(frozenset(c for _, c in above))
    return found


def features(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The columns ``keep`` and one column per feature; a null text counts as empty."""
    return with_counts(docs, text_col, *keep).select(*keep, *[F.expr(c).alias(n) for n, c in FEATURES.items()])


def learn(labelled: DataFrame, *, label_col: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002,
          max_rows: int = 50_000, seed: int = 1) -> RuleModel:
    """Fit on rows that have the features and a label, 0 or 1; rows with another label are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of their values.  With one class only, or no row, there
    are no rules and every text gets the smoothed share of label 1.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(*FEATURES, F.col(label_col).cast("double").alias("label"))
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64(*FEATURES), F.lit(n)) < max_rows)
    if good in (0, n):
        return RuleModel({}, math.log((good + 1) / (n - good + 1)))
    names = list(FEATURES)
    rows = saved(rows.repartition(1 + max_rows // 50_000))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted({r for t in forest.trees for r in paths(t.toDebugString, names)}, key=sorted)
    if not rules:
        return RuleModel({}, math.log((good + 1) / (n - good + 1)))
    met = rows.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleModel(weights, float(lasso.intercept))
