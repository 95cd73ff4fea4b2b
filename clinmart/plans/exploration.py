"""Exploratory analysis of raw assessments. Duplicates and zero readings are included unless noted otherwise."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.functions import disease_label, sentinel_to_null
from clinmart.operators import distribution, metrics, moments, profile
from clinmart.operators.frames import (
    drop_sentinel_rows,
    is_complete,
    numeric_columns,
    union_all,
    filter_to_key_range,
)
from clinmart.plans.inputs import read_assessments
from clinmart.schema import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    OUTCOME,
    SENTINEL_COLUMNS,
)
from clinmart.session import run_concurrently
from clinmart.sources.csv import infer_column_types, read_csv, write_csv
from clinmart.sources.scratch import scratch_path


def preview_rows(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the `count` assessments with the smallest ids.

    The ids are selected first so that the other columns are read only from files containing those ids.
    """
    rows = read_assessments(spark, folder)
    first_ids = rows.select("id").orderBy("id").limit(count)
    return filter_to_key_range(rows, first_ids, "id").orderBy("id").limit(count)


def profile_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's data type, null count and descriptive statistics, by descending null count."""
    return profile.profile(read_assessments(spark, folder), "id")


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's data type and null count, by descending null count.

    This subset of the full profile needs only one scan and does not sort the input.
    """
    return profile.null_report(read_assessments(spark, folder)).orderBy(
        F.desc("missing"), "column_name"
    )


def csv_infer_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the assessments as CSV and report the column types inferred when reading it without a schema."""
    output = output or scratch_path(spark, "export")
    write_csv(read_assessments(spark, folder), output)
    return infer_column_types(read_csv(spark, output))


def null_map(spark: SparkSession, folder: str, bucket_size: int = 1000) -> DataFrame:
    """Compute each column's null rate per id bucket, for a missing-value heatmap."""
    return profile.null_map(read_assessments(spark, folder), "id", bucket_size)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per value of the outcome, the site and each categorical feature."""
    return profile.value_counts(
        read_assessments(spark, folder), [OUTCOME, "dataset", *CATEGORICAL_FEATURES]
    )


def sex_outcome_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up row counts by sex and then outcome, with each group's share of its parent, for a sunburst chart."""
    return profile.hierarchy_counts(read_assessments(spark, folder), ["sex", OUTCOME])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns, using pairwise-complete rows."""
    rows = read_assessments(spark, folder)
    return moments.correlation_matrix(rows, numeric_columns(rows))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot quartiles and whiskers for each continuous column, and for age by sex."""
    rows = read_assessments(spark, folder)
    by_sex = partial(
        distribution.box_stats, rows.dropna(subset="sex"), ["age"], ["sex"]
    )
    return union_all(
        run_concurrently(
            spark, by_sex, partial(distribution.box_stats, rows, CONTINUOUS_FEATURES)
        )
    )


def histograms(
    spark: SparkSession, folder: str, bins: int = distribution.HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of resting blood pressure and cholesterol."""
    return distribution.histogram(
        read_assessments(spark, folder), SENTINEL_COLUMNS, bins
    )


def density_curves(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Compute kernel density estimates of resting blood pressure and cholesterol, scaled to their histograms."""
    return distribution.density_curve(
        read_assessments(spark, folder), SENTINEL_COLUMNS, points
    )


def central_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and mode of each continuous column."""
    summary = distribution.describe(
        read_assessments(spark, folder), CONTINUOUS_FEATURES
    )
    return summary.select("column_name", "mean", "median", "mode", "mode_rows")


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the continuous columns overall and per site, using approximate quartiles."""
    rows = read_assessments(spark, folder)
    per_site = distribution.describe_approx(rows, CONTINUOUS_FEATURES, ["dataset"])
    overall = distribution.describe_approx(rows, CONTINUOUS_FEATURES)
    summary = union_all(
        [
            per_site.withColumn("is_total", F.lit(False)),
            overall.withColumn("is_total", F.lit(True)),
        ]
    )
    return summary.filter("present > 0").select(
        "column_name", "is_total", *per_site.columns[1:]
    )


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each continuous column that are more than 1.5 * IQR below Q1 or above Q3."""
    outliers = distribution.iqr_outliers(
        read_assessments(spark, folder), CONTINUOUS_FEATURES
    )
    return outliers.select(
        "column_name", "lower_fence", "upper_fence", "below", "above", "outlier_count"
    )


def iqr_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Count outliers as in `iqr_outliers`, with bounds computed from approximate quartiles."""
    outliers = distribution.iqr_outliers(
        read_assessments(spark, folder), CONTINUOUS_FEATURES, approximate=True
    )
    return outliers.select(
        "column_name",
        "present",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "outlier_count",
    )


def sentinel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise blood pressure and cholesterol before and after handling zero sentinels.

    Rows with zero blood pressure are dropped, and zero cholesterol is set to null.
    """
    before = read_assessments(spark, folder)
    after = drop_sentinel_rows(before, "trestbps").withColumn(
        "chol", sentinel_to_null(F.col("chol"))
    )

    def summarise(stage: str, rows: DataFrame) -> DataFrame:
        stats = (
            "total_rows",
            "present",
            "mean",
            "std",
            "min_value",
            "median",
            "mode",
            "max_value",
        )
        return distribution.describe(rows, SENTINEL_COLUMNS).select(
            "column_name", F.lit(stage).alias("stage"), *stats
        )

    return union_all(
        run_concurrently(
            spark,
            partial(summarise, "before", before),
            partial(summarise, "after", after),
        )
    )


def site_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, nulls, zero readings and outliers per study site, to trace quality issues to their source."""
    rows = read_assessments(spark, folder)
    quality_checks = {
        "complete_rows": is_complete(rows),
        **{f"missing_{name}": F.isnull(name) for name in ("slope", "ca", "thal")},
        **{f"zero_{name}": F.col(name) == 0 for name in SENTINEL_COLUMNS},
        "outlier_rows": distribution.is_outlier(rows, CONTINUOUS_FEATURES),
    }
    return rows.groupBy("dataset").agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("id")).alias("repeated_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the univariate ROC AUC of each continuous feature against the disease label."""
    labelled = read_assessments(spark, folder).withColumn(
        "label", disease_label(F.col(OUTCOME))
    )
    scores = distribution.unpivot_numeric(labelled, CONTINUOUS_FEATURES, ["label"])
    return metrics.roc_auc(
        scores.withColumnRenamed("column_name", "score_name"),
        "label",
        "value",
        ["score_name"],
    )


def explore_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the exploration report in long format: shape, outcomes, age and outcome by sex, and correlations."""
    rows = read_assessments(spark, folder)
    # Every row count in the report can be derived from the age frequencies by sex and outcome.
    frequencies, correlations = run_concurrently(
        spark,
        partial(distribution.Frequencies.of, rows, ["age"], ["sex", OUTCOME]),
        partial(moments.correlation_matrix, rows, numeric_columns(rows)),
    )
    counts_df = frequencies.table
    total_rows = F.coalesce(F.sum("row_count"), F.lit(0))
    count_label = F.lit("count").alias("detail")
    shape = counts_df.agg(
        total_rows.alias("rows"), F.lit(len(rows.columns)).alias("columns")
    )
    age_stats = frequencies.summary(["sex"]).filter("sex IS NOT NULL AND present > 0")
    age_stats = age_stats.selectExpr(
        "sex", "min_value AS min", *distribution.QUARTILES, "max_value AS max"
    )
    sections = {
        "shape": shape.unpivot([], None, "item", "value").select(
            "item", count_label, "value"
        ),
        "outcome": counts_df.dropna(subset=OUTCOME)
        .groupBy(OUTCOME)
        .agg(count_label, total_rows),
        "age_by_sex": age_stats.unpivot("sex", None, "detail", "value"),
        "outcome_by_sex": counts_df.dropna(subset=["sex", OUTCOME])
        .groupBy("sex", OUTCOME)
        .agg(total_rows),
        "correlation": correlations.select("x", "y", "r"),
    }
    return union_all(
        section_df.toDF("item", "detail", "value").selectExpr(
            f"'{section}' AS section", "string(item)", "string(detail)", "double(value)"
        )
        for section, section_df in sections.items()
    )
