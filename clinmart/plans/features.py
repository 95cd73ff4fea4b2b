"""Feature encoding, scaling and train/test splits. Fitted state is saved to `output` for reuse on new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.functions import SEED, disease_label, recode
from clinmart.operators import split
from clinmart.operators.encode import Vocabulary
from clinmart.operators.frames import union_all
from clinmart.operators.preparation import Options, Preparation
from clinmart.operators.scale import Scaler
from clinmart.plans.inputs import (
    read_assessments,
    read_distinct_requests,
    read_requests,
)
from clinmart.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, OUTCOME
from clinmart.sources.scratch import materialize
from clinmart.sources.tables import publish


def label_encode(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Label-encode each categorical feature in sorted value order, treating null as its own category."""
    rows = read_assessments(spark, folder).select("id", *CATEGORICAL_FEATURES)
    vocabulary = Vocabulary.fit(rows, CATEGORICAL_FEATURES, gap_is_class=True)
    publish(spark, output, fitted={"vocabulary": vocabulary.save})
    return vocabulary.encode(rows)


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode deduplicated requests with the `label_encode` vocabulary. Unseen categories get the last index + 1."""
    vocabulary = Vocabulary.fit(
        read_assessments(spark, folder), CATEGORICAL_FEATURES, gap_is_class=True
    )
    return vocabulary.encode(
        read_distinct_requests(spark, folder).drop(*NUMERIC_FEATURES)
    )


def one_hot_encode(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the categorical features, with one indicator per observed category. Null encodes as all zeros."""
    rows = read_assessments(spark, folder)
    vocabulary = Vocabulary.fit(rows, CATEGORICAL_FEATURES)
    publish(
        spark, output, {"layout": vocabulary.layout()}, {"vocabulary": vocabulary.save}
    )
    return vocabulary.encode(rows).select(
        "id", vocabulary.indicators().alias("indicators")
    )


def scale_standard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Standardise the numeric features to mean 0 and population standard deviation 1."""
    rows = read_assessments(spark, folder).select("id", *NUMERIC_FEATURES)
    scaler = Scaler.fit(rows, NUMERIC_FEATURES, "standard")
    publish(spark, output, fitted={"scaler": scaler.save})
    return scaler.transform(rows)


def scale_minmax_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale assessments and requests, fitting on assessments only. Requests may fall outside [0, 1]."""
    assessments = read_assessments(spark, folder)
    sources = [
        ("assessment", assessments, "id"),
        ("request", read_requests(spark, folder), "request_id"),
    ]
    rows = union_all(
        table.select(
            F.lit(source).alias("source"),
            F.col(key).alias("row_key"),
            *NUMERIC_FEATURES
        )
        for source, table, key in sources
    )
    return Scaler.fit(assessments, NUMERIC_FEATURES, "minmax").transform(rows)


def _fit_transform_features(
    spark: SparkSession, folder: str, options: Options
) -> tuple[Preparation, DataFrame]:
    return Preparation.fit_transform(
        read_assessments(spark, folder), "id", FEATURES, CATEGORICAL_FEATURES, options
    )


def preprocess_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Build the feature table: `id`, `label` and the 13 features, imputed, encoded and scaled per `options`."""
    preprocessor, rows = _fit_transform_features(spark, folder, options)
    publish(spark, output, fitted={"preparation": preprocessor.save})
    features = (
        (*NUMERIC_FEATURES, "indicators") if options.encoding == "one_hot" else FEATURES
    )
    return rows.select("id", disease_label(F.col(OUTCOME)).alias("label"), *features)


def preprocess_complete_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from complete rows only, with one-hot encoding and min-max scaling."""
    return preprocess_features(
        spark, folder, output, Options("drop", "one_hot", "minmax")
    )


def prepare_requests(
    spark: SparkSession, folder: str, options: Options = Options()
) -> DataFrame:
    """Transform deduplicated requests with a preprocessor fitted on the assessments only."""
    preprocessor, _ = _fit_transform_features(spark, folder, options)
    return preprocessor.transform(read_distinct_requests(spark, folder))


def split_random(
    spark: SparkSession, folder: str, test_share: float = 0.15, seed: int = SEED
) -> DataFrame:
    """Flag each distinct id with `is_test` using a seeded random train/test split of exact size."""
    ids = materialize(read_assessments(spark, folder).select("id").distinct())
    split_result = split.split_random(ids, "id", test_share, seed)
    return ids.select(
        "id",
        split_result.is_test.alias("is_test"),
        F.lit(split_result.total_rows).cast("bigint").alias("total_rows"),
        F.lit(split_result.test_rows).cast("bigint").alias("test_rows"),
    )


def split_stratified(
    spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split ids as in `split_random`, stratified by disease label to preserve the class ratio in both sets."""
    labelled = read_assessments(spark, folder).select(
        "id", disease_label(F.col(OUTCOME)).alias("label")
    )
    ids = materialize(labelled.distinct())
    label = F.col("label")
    split_result = split.split_stratified(ids, "id", label, test_share, seed)
    return ids.select(
        "id",
        "label",
        split_result.is_test.alias("is_test"),
        recode(label, split_result.class_rows).cast("bigint").alias("class_rows"),
        recode(label, split_result.class_test_rows)
        .cast("bigint")
        .alias("class_test_rows"),
    )
