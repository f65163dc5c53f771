"""Quality classifier: a sparse ensemble of readable rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.llm.samples import logistic
from sortie.llm.text_stats import STATS, text_stats

_SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


@dataclass(frozen=True)
class Condition:
    """``stat`` is at most ``limit``, or above it."""

    stat: str
    above: bool
    limit: float

    def column(self, stats: Column) -> Column:
        value = stats.getField(self.stat)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic function of its rules' sum."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, stats: Column) -> Column:
        """The ensemble as one column expression, from 0 to 1."""
        return logistic(reduce(lambda total, r: total + r[0] * holds(r[1], stats), self.rules, F.lit(self.intercept)))


def holds(rule: Rule, stats: Column) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    return reduce(lambda a, b: a & b, [c.column(stats) for c in rule]).cast("double")


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to an inner node or leaf of the described trees, as a rule."""
    found: dict[Rule, None] = {}
    path: list[Condition] = []
    for line in description.splitlines():
        if split := _SPLIT.search(line):
            # Each level of a tree is indented by one space more; the roots by four.
            depth = len(line) - len(line.lstrip()) - 4
            path = [*path[:depth], Condition(STATS[int(split[2])], split[3] == ">", float(split[4]))]
            found[tuple(path)] = None
    return list(found)


def fit_rules(sample: DataFrame, label: str, text: str = "text", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn a rule ensemble from a bounded sample of labelled texts.

    Trees are grown on the texts' statistics, every path becomes a rule, and a logistic
    regression with an absolute penalty gives most rules the weight 0; those are dropped.
    With one class only, or no rows, the ensemble is a constant.
    """
    rows = sample.select(F.col(label).cast("double").alias("label"), text_stats(text).alias("stats")).coalesce(4).checkpoint()
    positive, n = rows.agg(F.sum("label"), F.count("*")).first()
    if not n or positive in (0, n):
        return RuleEnsemble(4.0 if n and positive else -4.0 if n else 0.0, ())
    flat = VectorAssembler(inputCols=list(STATS), outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(flat)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(0.0, ())
    names = [f"rule_{i}" for i in range(len(rules))]
    marked = rows.select("label", *[holds(r, F.col("stats")).alias(name) for r, name in zip(rules, names)])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(marked).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(vectors)
    weights = [(float(w), r) for w, r in zip(fitted.coefficients, rules) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(weights))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text", result: str = "quality_score") -> DataFrame:
    """``docs`` with the ensemble's score from 0 to 1 for every whole text.

    Null and empty texts are scored by their statistics, which are all 0.  A column already
    named ``result`` is replaced.
    """
    name = f"_{result}_stats"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, text_stats(text)).withColumn(result, ensemble.score(F.col(name))).drop(name)
