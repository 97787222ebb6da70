"""Jobs that train on labelled rows to predict missing values.

Each row is assigned a split in ``role``. Unlabelled rows are ``open``. Labelled rows whose ID is divisible by
five are ``test``: they are scored but held out from training, so accuracy can be measured from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import normalize_text
from keyloom.operators.imputation import predict_amount, predict_label
from keyloom.plans.inputs import read_customers, read_sales
from keyloom.sales import matching
from keyloom.sales.model import MISSING_TOKENS, PAIR_LABELS, PRODUCT_KEY
from keyloom.sources.scratch import materialize, unused_path
from keyloom.sources.tables import read_table

_HOLD_OUT_EVERY = 5
# If a variant has too few known costs, fall back to the margin of the first of these groups that has enough.
_MARGIN_FAMILIES = (
    ("product_id", "brand"),
    ("product_id", "list_price"),
    ("brand", "product_class"),
)


def predict_customer_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an entity resolution model on labelled customer pairs, save it, and score all pairs."""
    pairs_df = read_table(spark, data_dir, PAIR_LABELS).withColumn(
        "role", _assign_split(F.isnull("same_person"), "pair_id")
    )
    features_df = materialize(
        matching.build_pair_features(pairs_df, read_customers(spark, data_dir))
    )
    matcher = matching.train_matcher(_training_rows(features_df))
    matcher.save(output or unused_path(spark))
    return matching.score_pairs(matcher, features_df).select(
        "pair_id", "role", "score", "predicted"
    )


def predict_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry of each distinct customer record from its job title, training on labelled records."""
    label_col = "job_industry_category"
    role = _assign_split(
        F.isnull(label_col) | normalize_text(label_col).isin("", *MISSING_TOKENS),
        "customer_id",
    ).alias("role")
    customers_df = materialize(
        read_customers(spark, data_dir)
        .distinct()
        .select("customer_id", label_col, role, "job_title")
    )
    return predict_label(
        customers_df,
        _training_rows(customers_df),
        ["job_title"],
        label_col,
        "predicted_industry",
    ).drop("job_title")


def predict_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each sale with a positive price from its product and price."""
    priced_df = read_sales(spark, data_dir).where(F.col("list_price") > 0)
    sales_df = priced_df.withColumn(
        "role", _assign_split(F.isnull("standard_cost"), "transaction_id")
    )
    predictions_df = predict_amount(
        sales_df,
        _training_rows(sales_df),
        "standard_cost",
        "list_price",
        PRODUCT_KEY,
        _MARGIN_FAMILIES,
        "predicted_cost",
    )
    return predictions_df.select(
        "transaction_id", "list_price", "standard_cost", "role", "predicted_cost"
    )


def _assign_split(is_unlabelled: Column, id_column: str) -> Column:
    return (
        F.when(is_unlabelled, "open")
        .when(F.col(id_column) % _HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )


def _training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("role") == "train")
