"""Impute missing values from populated rows. The models are lookup tables fitted by aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import words
from keyloom.operators.joins import lookup_join
from keyloom.operators.ordering import weighted_medians
from keyloom.operators.relational import (
    count_by,
    distinct_rows,
    most_frequent,
    without_nulls,
)
from keyloom.sources.scratch import materialize

# Standard deviations by which a feature's precision is discounted to penalize small samples.
_WILSON_Z_SCORE = 2.0


def predict_label(
    df: DataFrame,
    training: DataFrame,
    text_columns: Sequence[str],
    label: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the ``label`` predicted by the most predictive word in ``text_columns``.

    Uses a decision list (Yarowsky, ACL 1994). Each word of each column is a feature that predicts its most
    frequent label in ``training``, scored by the lower confidence bound of its precision. A constant feature
    makes the most frequent label the fallback, so the result is null only if there are no training rows.
    """

    def extract_features(column: str) -> Column:
        return F.transform(
            words(column), lambda word: F.concat(F.lit(f"{column}:"), word)
        )

    feature = F.explode(
        F.concat(F.array(F.lit("")), *map(extract_features, text_columns))
    ).alias("_clue")
    examples = count_by(training, [*text_columns, label], "_n").select(
        feature, label, "_n"
    )
    label_counts = examples.groupBy("_clue", label).agg(F.sum("_n").alias("_n"))
    negated_score = -_wilson_lower_bound(F.max("_n"), F.sum("_n"))
    rule = F.struct(
        negated_score.alias("doubt"), most_frequent(F.col(label), "_n").alias("label")
    )
    rules = materialize(label_counts.groupBy("_clue").agg(rule.alias("_rule")))

    inputs = materialize(distinct_rows(df, text_columns).select(*text_columns, feature))
    predictions = (
        lookup_join(inputs, rules, ["_clue"], "inner")
        .groupBy(*text_columns)
        .agg(F.min("_rule")["label"].alias(name))
    )
    return lookup_join(df, materialize(predictions), text_columns, null_safe=True)


def predict_amount(
    df: DataFrame,
    training: DataFrame,
    target: str,
    base: str,
    item_key: Sequence[str],
    fallback_keys: Sequence[Sequence[str]],
    name: str,
    min_examples: int = 3,
) -> DataFrame:
    """Add column ``name`` with a non-negative estimate of the ``target`` amount from similar training rows.

    A row whose ``item_key`` has at least ``min_examples`` gets their median amount, which is unaffected by
    discounts and typos in its ``base`` amount. Any other row gets its positive ``base`` times the median ratio
    for the first of ``fallback_keys`` with enough examples, or the overall median ratio if none has enough.
    """
    group_columns = list(dict.fromkeys(chain(item_key, *fallback_keys, [base, target])))
    examples = materialize(
        count_by(without_nulls(training, [base, target]), group_columns, "_n")
    )
    amount = F.col(target).cast("double")
    ratio = amount / F.col(base)
    levels = {
        "_amount": (item_key, amount),
        **{f"_ratio{n}": (key, ratio) for n, key in enumerate(fallback_keys)},
    }

    samples = [
        examples.select(
            F.lit(level).alias("_level"), *keys, value.alias("_value"), "_n"
        )
        for level, (keys, value) in (levels | {"_overall": ((), ratio)}).items()
    ]
    all_samples = reduce(
        lambda acc, sample: acc.unionByName(sample, allowMissingColumns=True), samples
    )
    medians = materialize(
        weighted_medians(
            all_samples, all_samples.drop("_value", "_n").columns, "_value", "_n"
        )
    )

    joined = df
    for level, (keys, _) in levels.items():
        eligible_medians = medians.where(
            (F.col("_level") == level) & (F.col("_n") >= min_examples)
        )
        lookup = eligible_medians.select(*keys, F.col("_value").alias(level))
        joined = lookup_join(joined, lookup, keys, null_safe=True, keys_from=df)
    (overall_ratio,) = medians.where("_level = '_overall'").agg(F.max("_value")).first()
    best_ratio = F.coalesce(*list(levels)[1:], F.lit(overall_ratio).cast("double"))
    estimate = F.coalesce("_amount", best_ratio * F.col(base))
    return joined.select(
        *df.columns, F.when(estimate < 0, 0.0).otherwise(estimate).alias(name)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (1 - successes / trials) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)
