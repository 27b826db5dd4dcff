"""Small models of the colony, fitted with MLlib.

Counts and dates are highly repetitive, so each model is fitted to deduplicated examples weighted
by frequency. This keeps training iterations cheap regardless of the roster's size.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, sqrt, unix_date

from cagebook.functions.cohorts import is_male
from cagebook.functions.status import is_surplus
from cagebook.functions.tags import first_parent_tag
from cagebook.operators.genotypes import filter_complete_counts, with_counts
from cagebook.operators.joins import skew_join
from cagebook.sinks.scratch import materialize

PARENT_FEATURES = ["father_active", "mother_active"]
SURPLUS_FEATURES = ["is_male", "birth_day", "hgrna_active"]


def _build_weighted_examples(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the distinct examples with ``features``, ``label`` and a frequency ``weight``."""
    label = col(label_col).cast("double").alias("label")
    examples = materialize(
        df.groupBy(*feature_cols, label).agg(count("*").alias("weight"))
    )
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    return examples.withColumn("features", array_to_vector(feature_array))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the model's linear predictor as a column expression, to score without vectors."""
    terms = zip(feature_cols, model.coefficients.toArray().tolist())
    return (
        sum(col(name).cast("double") * weight for name, weight in terms)
        + model.intercept
    )


def build_inheritance_examples(pups: DataFrame, records: DataFrame) -> DataFrame:
    """Return dated pups with complete counts, with their ``actual`` and parents' active counts."""
    max_active_counts = (
        filter_complete_counts(records).groupBy("tag_clean").agg(F.max("hgrna_active"))
    )
    examples = filter_complete_counts(pups).select(
        "row_id",
        "birth_date",
        col("hgrna_active").alias("actual"),
        *(first_parent_tag(parent).alias(parent) for parent in ("father", "mother")),
    )
    for parent in ("father", "mother"):
        examples = skew_join(
            examples, max_active_counts.toDF(parent, f"{parent}_active"), [parent]
        )
    return examples.select("row_id", "birth_date", *PARENT_FEATURES, "actual")


def predict_active_count(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a linear regression on the parents' counts and add ``predicted`` to ``test_df``."""
    examples = _build_weighted_examples(train_df, PARENT_FEATURES, "actual")
    if examples.isEmpty():
        return test_df.withColumn("predicted", sum(map(col, PARENT_FEATURES)) / 2)
    model = LinearRegression(weightCol="weight").fit(examples)
    return test_df.withColumn("predicted", _linear_predictor(model, PARENT_FEATURES))


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    error = col("predicted") - col("actual")
    return predictions.agg(
        count("*").alias("examples"),
        sqrt(avg(error * error)).alias("root_mean_squared_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
    )


def build_surplus_examples(live_animals: DataFrame) -> DataFrame:
    """Return the surplus model's features and the ``surplus`` label for living animals."""
    return with_counts(live_animals).select(
        "row_id",
        "birth_date",
        is_male().alias("is_male"),
        unix_date("birth_date").alias("birth_day"),
        "hgrna_active",
        is_surplus("status").alias("surplus"),
    )


def score_surplus(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and add the surplus probability to ``test_df`` as ``score``."""
    examples = _build_weighted_examples(train_df, SURPLUS_FEATURES, "surplus")
    if examples.isEmpty():
        return test_df.withColumn("score", lit(0.5))
    model = LogisticRegression(weightCol="weight", family="binomial").fit(examples)
    return test_df.withColumn(
        "score", 1 / (1 + exp(-_linear_predictor(model, SURPLUS_FEATURES)))
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return the number of scored examples and the area under their ROC curve."""
    labelled = scored.withColumn("label", col("surplus").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
    return scored.agg(count("*").alias("examples")).withColumn(
        "area_under_roc", lit(auc)
    )
