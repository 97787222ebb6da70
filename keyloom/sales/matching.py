"""Train a classifier on manually labelled pairs to predict whether two customer records are the same person.

Each pair is reduced to binary comparison features that do not depend on record order or ids. Pairs with the
same features and label are aggregated into one weighted example, so the training set stays small regardless
of the number of labelled pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import empty_to_null, normalize_text
from keyloom.operators.joins import lookup_join, rows_matching
from keyloom.operators.relational import (
    count_by,
    insert_values,
    alias_columns,
    without_nulls,
)
from keyloom.operators.screening import non_conflicting_records
from keyloom.sources.scratch import materialize

# These columns are entered manually, so typos and blanks are treated separately from real mismatches.
_FUZZY_MATCH_COLUMNS = ("first_name", "last_name", "dob", "address")
_EXACT_MATCH_COLUMNS = (
    "gender",
    "job_title",
    "job_industry_category",
    "wealth_segment",
    "owns_car",
    "postcode",
    "country",
)
_MAX_TYPO_EDITS = 2

FEATURE_COLUMNS = [
    *[f"same_{column}" for column in (*_FUZZY_MATCH_COLUMNS, *_EXACT_MATCH_COLUMNS)],
    *[
        f"{kind}_{column}"
        for column in _FUZZY_MATCH_COLUMNS
        for kind in ("near", "blank")
    ],
]


def build_pair_features(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the binary ``FEATURE_COLUMNS``, keeping only pairs where each id has exactly one distinct record."""
    paired_ids = pairs.select(
        F.explode(F.array("customer_id_a", "customer_id_b")).alias("customer_id")
    )
    records = non_conflicting_records(
        rows_matching(cards, paired_ids, ["customer_id"]), ["customer_id"]
    )
    attributes = F.struct(
        *alias_columns(
            {
                c: empty_to_null(normalize_text(F.col(c).cast("string")))
                for c in (*_FUZZY_MATCH_COLUMNS, *_EXACT_MATCH_COLUMNS)
            }
        )
    )
    normalized = materialize(records.select("customer_id", attributes.alias("card")))
    joined = pairs
    for side in ("a", "b"):
        join_key = f"customer_id_{side}"
        joined = lookup_join(
            joined,
            normalized.toDF(join_key, f"_{side}"),
            [join_key],
            "inner",
            keys_from=pairs,
        )

    features: dict[str, Column] = {}
    for column in (*_FUZZY_MATCH_COLUMNS, *_EXACT_MATCH_COLUMNS):
        a, b = F.col("_a")[column], F.col("_b")[column]
        features[f"same_{column}"] = a == b
        features[f"near_{column}"] = F.levenshtein(a, b, _MAX_TYPO_EDITS) > 0
        features[f"blank_{column}"] = a.isNull() | b.isNull()
    return joined.select(
        *pairs.columns,
        *[F.when(features[c], 1.0).otherwise(0.0).alias(c) for c in FEATURE_COLUMNS],
    )


def train_matcher(pair_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the pairs that have a ``same_person`` label."""
    labelled = without_nulls(pair_features, ["same_person"]).withColumn(
        "label", F.col("same_person").cast("double")
    )
    # Add a weak prior, which also keeps the fit well defined with few labels or only one class.
    prior = [
        {
            **{c: float(is_match and c.startswith("same_")) for c in FEATURE_COLUMNS},
            "label": float(is_match),
            "weight": 1,
        }
        for is_match in (True, False)
    ]
    examples = materialize(
        insert_values(count_by(labelled, [*FEATURE_COLUMNS, "label"], "weight"), prior)
    )
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_pairs(matcher: PipelineModel, pair_features: DataFrame) -> DataFrame:
    """Return the pairs with their match probability (``score``) and ``predicted``, true when ``score`` >= 0.5."""
    score = vector_to_array(F.col("probability"))[1]
    passthrough_columns = [
        column for column in pair_features.columns if column not in FEATURE_COLUMNS
    ]
    return matcher.transform(pair_features).select(
        *passthrough_columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )
