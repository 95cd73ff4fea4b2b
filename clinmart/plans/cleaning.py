"""Missing-value detection and imputation for raw assessments. Duplicates and observed values are preserved.

The random forest imputers train on at most `forest_rows` complete rows, sampled by a seeded hash of the id.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.functions import SEED, cut, recode, sentinel_to_null
from clinmart.models.imputer import IMPUTER_ROWS, IMPUTER_TREES, ForestImputer
from clinmart.operators import fill
from clinmart.operators.distribution import (
    HISTOGRAM_BINS,
    QUARTILES,
    box_stats,
    density_curve,
    describe,
    histogram,
    iqr_outliers,
)
from clinmart.operators.encode import Vocabulary
from clinmart.operators.frames import (
    complete_rows,
    drop_sentinel_rows,
    incomplete_rows,
    create_local_df,
    union_all,
)
from clinmart.operators.iterative import IterativeImputer
from clinmart.operators.neighbours import NEIGHBOURS, NeighbourSearch
from clinmart.operators.profile import null_report
from clinmart.plans.inputs import read_assessments
from clinmart.schema import (
    ASSESSMENT_SCHEMA,
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    OUTCOME,
    SENTINEL_COLUMNS,
)
from clinmart.session import run_concurrently
from clinmart.sources.scratch import materialize
from clinmart.sources.tables import Tables, publish
from clinmart.warehouse.staging import with_event_time

# Columns whose null rate is high enough to need model-based imputation, and their predictors.
# The outcome is excluded to prevent target leakage into downstream models.
FOREST_TARGETS = ("slope", "ca", "thal")
FOREST_PREDICTORS = tuple(
    name
    for name in ASSESSMENT_SCHEMA.names
    if name not in ("id", OUTCOME, *FOREST_TARGETS)
)

# Distance features for KNN imputation of cholesterol, and the numeric encoding used for sex.
CHOLESTEROL_FEATURES = ("age", "sex_code", "trestbps", "thalch")
SEX_CODES = {"Male": 1, "Female": 0}


def fill_low_null_columns(
    rows: DataFrame, report: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Impute columns under 10% null with their median or mode; return the rows and a report of those columns."""
    low_null_df = fill.low_null_columns(
        rows.select(*ASSESSMENT_SCHEMA.names).drop(OUTCOME), report=report
    )
    null_stats = low_null_df.collect()
    filled = fill.impute_simple(
        rows, [column.column_name for column in null_stats if column.missing]
    )
    return filled.withColumn("age", F.col("age").cast("double")), create_local_df(
        rows.sparkSession, null_stats, low_null_df.schema
    )


def _prepare_knn_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "chol": sentinel_to_null(F.col("chol")),
            "sex_code": recode(F.col("sex"), SEX_CODES),
        }
    )


def cholesterol_repair(
    rows: DataFrame, neighbours: int = NEIGHBOURS
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform for these same `rows` that imputes zero or null cholesterol with the KNN mean."""
    features_df = _prepare_knn_features(rows)
    impute = NeighbourSearch(CHOLESTEROL_FEATURES, ["chol"], neighbours).filler(
        features_df, features_df, "id"
    )
    return lambda df: impute(_prepare_knn_features(df)).drop("sex_code")


def _fit_forest_imputer(
    filled: DataFrame, trees: int, forest_rows: int
) -> ForestImputer:
    rows = filled.select(*ASSESSMENT_SCHEMA.names)
    return ForestImputer.fit(
        rows, "id", FOREST_PREDICTORS, FOREST_TARGETS, trees, max_rows=forest_rows
    )


def _encode_assessments(
    spark: SparkSession, folder: str
) -> tuple[Vocabulary, DataFrame]:
    rows = read_assessments(spark, folder).select("id", *FEATURES)
    vocabulary = Vocabulary.fit(rows, CATEGORICAL_FEATURES, gap_is_class=True)
    return vocabulary, vocabulary.encode(rows)


def completeness_split(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish complete and incomplete assessments as separate tables and return their union."""
    rows = read_assessments(spark, folder)
    published = publish(
        spark,
        output,
        {"complete": complete_rows(rows), "incomplete": incomplete_rows(rows)},
    )
    return union_all(
        table.withColumn("is_complete", F.lit(name == "complete"))
        for name, table in published.items()
    )


def backfill_event_time(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Return each assessment's event time, backfilled with a seeded random date in 2023 if the table has none."""
    return with_event_time(
        read_assessments(spark, folder, keep_event_time=True), seed
    ).select("id", "event_time")


def age_bins(
    spark: SparkSession,
    folder: str,
    edges: Sequence[float] = (30, 40, 56, 80),
    labels: Sequence[str] = ("30-39", "40-55", "56-79"),
) -> DataFrame:
    """Bin assessments into age groups. Ages outside the bin edges get a null group."""
    return read_assessments(spark, folder).select(
        "id", "age", cut(F.col("age"), edges, labels).alias("age_group")
    )


def light_gap_columns(
    spark: SparkSession, folder: str, percent: float = fill.LOW_NULL_PERCENT
) -> DataFrame:
    """List the columns with a null rate low enough for median or mode imputation, excluding the outcome."""
    return fill.low_null_columns(read_assessments(spark, folder).drop(OUTCOME), percent)


def impute_light_gaps(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute columns under 10% null with their median or mode, and publish the list of those columns."""
    filled, low_null_df = fill_low_null_columns(read_assessments(spark, folder))
    publish(spark, output, {"light_gap_columns": low_null_df})
    return filled


def repair_cholesterol(
    spark: SparkSession, folder: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Impute zero or null cholesterol with the mean of the nearest neighbours."""
    rows = read_assessments(spark, folder).withColumn(
        "repaired", sentinel_to_null(F.col("chol")).isNull()
    )
    return rows.transform(cholesterol_repair(rows, neighbours)).select(
        "id", "chol", "repaired"
    )


def _repaired_readings(filled: DataFrame) -> DataFrame:
    valid_df = drop_sentinel_rows(filled, "trestbps")
    return materialize(
        valid_df.transform(cholesterol_repair(valid_df)).select(*SENTINEL_COLUMNS)
    )


def repaired_histograms(
    spark: SparkSession, folder: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of cleaned blood pressure and cholesterol, for comparison with the raw histograms."""
    filled, _ = fill_low_null_columns(read_assessments(spark, folder))
    return histogram(_repaired_readings(filled), SENTINEL_COLUMNS, bins)


def cleaning_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics for reviewing a cleaning run, one per row.

    Stage 'filled' has box plot statistics and outlier counts for the continuous columns after low-null
    columns are imputed. Stage 'repaired' has summary statistics and density curves for blood pressure and
    cholesterol after also dropping rows with zero blood pressure and imputing cholesterol.
    """
    filled, _ = fill_low_null_columns(read_assessments(spark, folder))
    box_stats_df, outliers, repaired = run_concurrently(
        spark,
        partial(box_stats, filled, CONTINUOUS_FEATURES),
        partial(iqr_outliers, filled, CONTINUOUS_FEATURES),
        partial(_repaired_readings, filled),
    )

    def unpivot_metrics(
        stage: str, stats_df: DataFrame, *metric_names: str
    ) -> DataFrame:
        metric_columns = [F.col(name).cast("double") for name in metric_names]
        long_df = stats_df.filter("present > 0").unpivot(
            "column_name", metric_columns, "figure", "value"
        )
        return long_df.withColumns({"stage": F.lit(stage), "point": F.lit(0)})

    statistics = (
        "present",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
        "mode",
    )
    curves = density_curve(repaired, SENTINEL_COLUMNS).selectExpr(
        "'repaired' AS stage",
        "column_name",
        "'density' AS figure",
        "point",
        "x",
        "height AS value",
    )
    return union_all(
        [
            curves,
            unpivot_metrics(
                "filled", box_stats_df, "whisker_low", *QUARTILES, "whisker_high"
            ),
            unpivot_metrics("filled", outliers, "outlier_count"),
            unpivot_metrics(
                "repaired", describe(repaired, SENTINEL_COLUMNS), *statistics
            ),
        ]
    )


def impute_knn(
    spark: SparkSession, folder: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Impute each missing numeric value with the mean of the nearest neighbours that have that value."""
    _, rows = _encode_assessments(spark, folder)
    filled = NeighbourSearch(FEATURES, NUMERIC_FEATURES, neighbours).impute(
        rows, rows, "id"
    )
    return filled.select("id", *NUMERIC_FEATURES)


def impute_knn_approx(
    spark: SparkSession,
    folder: str,
    neighbours: int = NEIGHBOURS,
    slack: float = 1.5,
    within: float = 0.93,
) -> DataFrame:
    """Return the donors and their mean for each missing numeric value, using approximate KNN with block pruning.

    For roughly a fraction `within` or more of each column's missing values, the farthest donor's squared
    distance is at most `slack` times that of the exact search.
    """
    _, rows = _encode_assessments(spark, folder)
    return NeighbourSearch(
        FEATURES, NUMERIC_FEATURES, neighbours, slack, within
    ).donors_of(rows, rows, "id")


def impute_iterative(
    spark: SparkSession, folder: str, output: str | None = None, max_rounds: int = 10
) -> DataFrame:
    """Impute numeric columns by iteratively regressing each on the other features, and save the fitted models."""
    vocabulary, rows = _encode_assessments(spark, folder)
    imputer = IterativeImputer.fit(
        rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES, max_rounds
    )
    publish(
        spark, output, fitted={"vocabulary": vocabulary.save, "imputer": imputer.save}
    )
    return imputer.transform(rows).select(
        "id", *NUMERIC_FEATURES, F.lit(imputer.rounds).alias("rounds")
    )


def impute_by_forest(
    spark: SparkSession,
    folder: str,
    trees: int = IMPUTER_TREES,
    forest_rows: int = IMPUTER_ROWS,
) -> DataFrame:
    """Impute slope, vessel count and thal with random forests trained on the complete assessments."""
    filled, _ = fill_low_null_columns(read_assessments(spark, folder))
    imputer = _fit_forest_imputer(filled, trees, forest_rows)
    prediction_columns = [f"{name}_predicted" for name in FOREST_TARGETS]
    return imputer.fill(imputer.predict(filled)).select(
        "id", "role", *FOREST_TARGETS, *prediction_columns
    )


def imputer_quality(
    spark: SparkSession,
    folder: str,
    trees: int = IMPUTER_TREES,
    forest_rows: int = IMPUTER_ROWS,
) -> DataFrame:
    """Report holdout accuracy and per-class metrics for the random forests that `impute_by_forest` trains."""
    filled, _ = fill_low_null_columns(read_assessments(spark, folder))
    return _fit_forest_imputer(filled, trees, forest_rows).quality()


def clean_assessments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    trees: int = IMPUTER_TREES,
    forest_rows: int = IMPUTER_ROWS,
) -> DataFrame:
    """Run the full cleaning pipeline.

    Backfills event times, imputes low-null columns by median or mode and high-null columns by random
    forest, drops rows with zero blood pressure, and imputes cholesterol.

    Publishes the cleaned `assessments` with three reports: `gaps` (null counts before and after),
    `imputer_quality`, and `outliers` (detected before zero sentinels are handled, and not removed).
    """
    raw = with_event_time(read_assessments(spark, folder, keep_event_time=True))
    raw_null_report = spark.createDataFrame(null_report(raw).toArrow())
    filled, _ = fill_low_null_columns(raw, raw_null_report)
    valid_df = drop_sentinel_rows(filled, "trestbps")
    # The forest imputer changes no column that the other two steps read, so all three can run concurrently.
    imputer, impute_cholesterol, outliers = run_concurrently(
        spark,
        partial(_fit_forest_imputer, filled, trees, forest_rows),
        partial(cholesterol_repair, valid_df),
        partial(iqr_outliers, filled, CONTINUOUS_FEATURES),
    )
    cleaned = valid_df.transform(imputer.transform).transform(impute_cholesterol)

    def build_null_report(published: Tables) -> Tables:
        stages = {
            "before": raw_null_report,
            "after": null_report(published["assessments"]),
        }
        return {
            "gaps": union_all(
                report.withColumn("stage", F.lit(name))
                for name, report in stages.items()
            )
        }

    tables = {
        "assessments": cleaned,
        "imputer_quality": imputer.quality(),
        "outliers": outliers,
    }
    return publish(spark, output, tables, reports=build_null_report)["assessments"]
