"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees propose the rules: every path from a root is a conjunction of
limits on statistics. A logistic regression with a lasso penalty weighs them
and drops most. What is left is one Spark column expression.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statistics of a text, all between 0 and 1 but for the sizes.
STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "upper", "digits", "marks", "symbols",
              "marked_words", "line_length", "distinct_lines", "compressed")

#: Class of each ASCII byte: upper case, lower case, digit, mark (.,;:'"-?!()), symbol, space.
_CLASS = bytes(
    b"U"[0] if 65 <= b <= 90 else b"l"[0] if 97 <= b <= 122 or b >= 128 else b"d"[0] if 48 <= b <= 57
    else b" "[0] if b in b" \t\n\r\v\f" else b"m"[0] if b in b".,;:'\"-?!()" else b"s"[0] for b in range(256))
_PIECE = 1 << 20


def _compressed(raw: bytes) -> float:
    """Size after compression, relative to the text, piece by piece."""
    return sum(len(zlib.compress(raw[i:i + _PIECE], 1)) for i in range(0, len(raw), _PIECE)) / len(raw)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of a whole text; all 0 without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    kinds, n, count = raw.translate(_CLASS), len(raw), {}
    for word in words:
        count[word] = count.get(word, 0) + 1
    lines = raw.split(b"\n")
    marked = sum(map(kinds.count, (b"m ", b"s ", b"m\n", b"s\n"))) + kinds.endswith((b"m", b"s"))
    return (float(len(words).bit_length()), (n - kinds.count(b" ")) / len(words), len(count) / len(words),
            max(count.values()) / len(words), kinds.count(b"U") / n, kinds.count(b"d") / n, kinds.count(b"m") / n,
            kinds.count(b"s") / n, marked / len(words), len(words) / len(lines), len(set(lines)) / len(lines),
            _compressed(raw))


def statistics(text: Column) -> Column:
    """The statistics of a text column, as a struct."""
    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return measure(text)


class Limit(NamedTuple):
    statistic: str
    above: bool
    value: float

    def column(self, stats: Column) -> Column:
        x = stats[self.statistic]
        return x > self.value if self.above else x <= self.value


Rule = tuple[Limit, ...]


def rule_column(rule: Rule, stats: Column) -> Column:
    out = F.lit(True)
    for limit in rule:
        out = out & limit.column(stats)
    return out.cast("double")


def tree_rules(node, path: Rule = ()) -> set[Rule]:
    """Every path from the root of a fitted tree, as a rule."""
    found = {path} if path else set()
    if node.subtreeDepth():
        name, value = STATISTICS[node.split().featureIndex()], node.split().threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            # A later limit on the same side of a statistic replaces the earlier.
            kept = tuple(x for x in path if (x.statistic, x.above) != (name, above))
            found |= tree_rules(child, tuple(sorted((*kept, Limit(name, above, value)))))
    return found


class RuleModel(NamedTuple):
    bias: float
    weights: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 from a struct of statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.lit(weight) * rule_column(rule, stats)
        return 1 / (1 + F.exp(-total))


def learn(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 5e-4, seed: int = 1) -> RuleModel:
    """Fits the ensemble to rows with ``stats`` (struct) and ``label`` (0 or 1).

    Rows without a label are left out. With a single label, or no rows, the
    model has no rules and gives the share of label 1 (smoothed, so 0.5 for no
    rows).
    """
    examples = examples.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    n, ones = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), {})
    flat = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        examples.select("label", "stats.*")).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                    seed=seed).fit(flat)
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode")) for t in forest.trees)))
    met = examples.select("label", *[rule_column(r, F.col("stats")).alias(f"r{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met)
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        met.select("label", "features"))
    return RuleModel(fit.intercept, {r: float(w) for r, w in zip(rules, fit.coefficients.toArray()) if w})
