"""Evaluation metrics for any DataFrame of predictions, computed for several models or tasks at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import ratio_or_zero
from clinmart.operators.frames import join_null_safe, nan_to_null
from clinmart.operators.ranking import running_totals
from clinmart.sources.scratch import materialize, materialize_with_count

_SCORES = ("precision", "recall", "f1")


def accuracy(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the fraction of correct predictions per group."""
    return df.groupBy(*by).agg(
        F.avg((F.col(actual) == F.col(predicted)).cast("int")).alias("accuracy")
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact area under the ROC curve per group, with counts of `positives` and `negatives`.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting
    as half. It is computed from counts per score, without enumerating the pairs. Rows with a missing
    score are excluded, and the AUC is null if either class is absent.
    """
    has_score = F.col(score).isNotNull()
    is_positive = F.col(label) == 1
    counts = (
        nan_to_null(df)
        .groupBy(*by, score)
        .agg(
            F.count_if(has_score & is_positive).alias("hits"),
            F.count_if(has_score & ~is_positive).alias("misses"),
        )
    )
    ranked = running_totals(
        *materialize_with_count(counts), by, score, {"misses": "misses"}
    )
    return ranked.groupBy(*by).agg(
        F.expr("coalesce(sum(hits), 0) AS positives"),
        F.expr("coalesce(sum(misses), 0) AS negatives"),
        F.expr(
            "try_divide(sum(hits * (misses_before + misses / 2)), double(sum(hits)) * sum(misses)) AS auc"
        ),
    )


def _cell_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    pairs = df.select(
        *by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")
    )
    return pairs.groupBy(*by, "actual", "predicted").agg(
        F.count("*").alias("row_count")
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `actual` and `predicted` class, filling the empty cells of each group's matrix with 0."""
    counts = materialize(_cell_counts(df, actual, predicted, by))
    class_pairs = (
        counts.select(*by, F.explode(F.array("actual", "predicted")).alias("class"))
        .groupBy(*by)
        .agg(F.collect_set("class").alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .select(*by, "actual", F.explode("classes").alias("predicted"))
    )
    return join_null_safe(
        class_pairs, counts, [*by, "actual", "predicted"], "left"
    ).fillna(0, ["row_count"])


def class_scores(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and the `support`, `predicted` and `correct` counts per group and class.

    The classes are the union of the actual and predicted values. Undefined metrics are reported as 0.
    """
    unpivoted_df = _cell_counts(df, actual, predicted, by).selectExpr(
        *by,
        "row_count",
        "actual = predicted AS is_right",
        "stack(2, string(actual), true, string(predicted), false) AS (class_name, is_actual)",
    )
    counts = unpivoted_df.groupBy(*by, "class_name").agg(
        F.expr("sum(IF(is_actual, row_count, 0)) AS support"),
        F.expr("sum(IF(is_actual, 0, row_count)) AS predicted"),
        F.expr("sum(IF(is_actual AND is_right, row_count, 0)) AS correct"),
    )
    support = F.col("support")
    predicted_count = F.col("predicted")
    true_positives = F.col("correct")
    return counts.withColumns(
        {
            "precision": ratio_or_zero(true_positives, predicted_count),
            "recall": ratio_or_zero(true_positives, support),
            "f1": ratio_or_zero(2 * true_positives, support + predicted_count),
        }
    )


def classification_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `class_scores` plus 'macro avg' and 'weighted avg' rows, with the group's accuracy on every row."""
    support = F.sum("support")

    def build_average_row(name: str, weight: Column) -> Column:
        averages = [
            (F.sum(F.col(score) * weight) / F.sum(weight)).alias(score)
            for score in _SCORES
        ]
        return F.struct(
            F.lit(name).alias("class_name"), *averages, support.alias("support")
        )

    class_rows = F.collect_list(F.struct("class_name", *_SCORES, "support"))
    average_rows = F.array(
        build_average_row("macro avg", F.lit(1)),
        build_average_row("weighted avg", F.col("support")),
    )
    return (
        class_scores(df, actual, predicted, by)
        .groupBy(*by)
        .agg(
            F.concat(F.sort_array(class_rows), average_rows).alias("lines"),
            (F.sum("correct") / support).alias("accuracy"),
        )
        .filter("accuracy IS NOT NULL")
        .select(*by, F.inline("lines"), "accuracy")
    )
