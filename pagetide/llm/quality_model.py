"""An interpretable quality classifier based on a small set of rules.

Implements the rule ensemble (RuleFit) of Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
A forest of shallow trees is trained on text statistics, and the path to each node becomes a candidate rule. Lasso
logistic regression selects a sparse subset. Scoring is a single column expression, so executors need neither a
model object nor Python workers.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.expressions import (
    count_matches,
    let,
    null_to_empty,
    record,
    uniform,
    with_struct_fields,
    split_words,
)
from pagetide.llm.quality_rules import SENTENCE_END_PATTERN, SYMBOL_PATTERN
from pagetide.llm.tables import read_corpus
from pagetide.sources.storage import materialize

TREE_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Labelled rows are downsampled by id when they exceed ``max_examples``."""

    max_examples: int = 100_000
    trees: int = 24
    depth: int = 3
    lasso: float = 0.002
    seed: int = 0


class Condition(NamedTuple):
    """A threshold comparison on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def rule_to_sql(rule: Rule) -> str:
    """Convert a rule to a Spark SQL predicate on the statistic columns."""
    return " AND ".join(map(str, rule))


def _rule_indicator(rule: Rule) -> Column:
    return F.expr(f"double({rule_to_sql(rule)})")


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def to_json(self) -> str:
        """Serialize the model to readable JSON suitable for review and version control."""
        rules = [
            {"if": [cond._asdict() for cond in rule], "add": weight}
            for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize ``to_json`` output losslessly. Raises ``ValueError`` if a statistic is not an identifier."""

        def parse_condition(statistic: str, above: bool, threshold: float) -> Condition:
            if not statistic.isidentifier():
                raise ValueError(f"{statistic!r} is not the name of a statistic")
            return Condition(statistic, above, float(threshold))

        model = json.loads(text)
        weights = {
            tuple(parse_condition(**cond) for cond in rule["if"]): rule["add"]
            for rule in model["rules"]
        }
        return cls(model["intercept"], weights)

    def probability(self) -> Column:
        """Compile the model into a probability expression over the columns from ``with_text_statistics``."""
        terms = (
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, computed only from the full text.

        All rows are preserved, including duplicates and rows with a null id. Null text is scored as empty text.
        An existing ``score`` column is overwritten; all others are kept, even if they share a statistic's name.
        """
        stats_df = with_text_statistics(docs.select(F.struct("*").alias("doc"), "text"))
        scored_df = stats_df.select(
            F.col("doc").withField("score", self.probability()).alias("doc")
        )
        return scored_df.select("doc.*")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add language-independent ``text`` statistics for use as features. Ratios with a zero denominator are 0."""
    text = null_to_empty("text")

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return let(
            items,
            lambda arr: safe_ratio(
                F.size(arr) - F.size(F.array_distinct(arr)), F.size(arr)
            ),
        )

    def count_char(character: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        n_chars = parts["chars"]
        n_words = F.size(words)
        punctuated_lines = F.filter(
            lines,
            lambda line: F.right(F.rtrim(line), F.lit(1)).rlike(SENTENCE_END_PATTERN),
        )
        return record(
            log_words=F.log1p(n_words),
            chars_per_word=safe_ratio(n_chars, n_words),
            words_per_line=safe_ratio(n_words, F.size(lines)),
            symbols_per_word=safe_ratio(count_matches(text, SYMBOL_PATTERN), n_words),
            exclamations_per_word=safe_ratio(count_char("!"), n_words),
            stops_per_word=safe_ratio(count_char("."), n_words),
            capital_share=safe_ratio(count_matches(text, r"\p{Lu}"), n_chars),
            digit_share=safe_ratio(count_matches(text, "[0123456789]"), n_chars),
            echo_share=safe_ratio(
                F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))),
                n_words,
            ),
            repeated_word_share=duplicate_ratio(words),
            repeated_pair_share=duplicate_ratio(
                F.transform(
                    words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
                )
            ),
            repeated_line_share=duplicate_ratio(lines),
            finished_line_share=safe_ratio(F.size(punctuated_lines), F.size(lines)),
        )

    parts = record(
        words=F.transform(split_words(text), lambda word: F.xxhash64(word)),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        chars=F.length(text),
    )
    return with_struct_fields(docs, let(parts, compute_statistics))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: Training
) -> DataFrame:
    """Materialize ``label`` and statistics for up to ``max_examples`` documents as one deterministically sorted file."""
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sample_key = uniform("doc_id", F.lit(settings.seed))
    sampled_labels = valid_labels.filter(
        sample_key * valid_labels.count() < settings.max_examples
    ).distinct()
    sampled_labels = sampled_labels.orderBy(sample_key, "label").limit(
        settings.max_examples
    )
    stats_df = with_text_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    ).drop("text")
    return materialize(
        stats_df.orderBy(sample_key, *stats_df.columns)
        .limit(settings.max_examples)
        .drop("doc_id")
    )


def _extract_tree_rules(
    tree: DecisionTreeClassificationModel, feature_names: list[str]
) -> Iterator[Rule]:
    """Yield the decision path to each node as a rule, keeping the deepest condition per statistic and direction."""
    path: dict[int, Condition] = {}
    for indent, feature_index, op, threshold in TREE_BRANCH_PATTERN.findall(
        tree.toDebugString
    ):
        path = {depth: cond for depth, cond in path.items() if depth < len(indent)}
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], op == ">", float(threshold)
        )
        yield tuple(
            sorted(
                {(cond.statistic, cond.above): cond for cond in path.values()}.values()
            )
        )


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: Training = Training()
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels.quality`` from document text, joined on ``doc_id``.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Identical labels are
    deduplicated; conflicting labels are both kept. With no examples, a single class or no informative splits, the
    model has no rules and predicts the smoothed fraction of good documents.
    """
    examples = _build_training_examples(docs, labels, settings).coalesce(1)
    feature_names = [name for name in examples.columns if name != "label"]
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    if not n_positive or not n_negative:
        return prior

    def assemble_features(features: list[Column] | list[str]) -> DataFrame:
        return examples.select(
            "label", array_to_vector(F.array(*features)).alias("features")
        )

    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=128,
        seed=settings.seed,
    )
    rules = sorted(
        {
            rule
            for tree in forest.fit(assemble_features(feature_names)).trees
            for rule in _extract_tree_rules(tree, feature_names)
        }
    )
    if not rules:
        return prior
    lasso = LogisticRegression(
        regParam=settings.lasso, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    lasso_model = lasso.fit(
        assemble_features([_rule_indicator(rule) for rule in rules])
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of a third of the ids for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = fit_rule_ensemble(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
