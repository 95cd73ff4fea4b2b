"""Impute missing values in categorical columns using random forests trained on the complete rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import SEED, category_text, ratio_or_zero
from clinmart.models.forest import Classifier, Forest, Regions, classifier
from clinmart.operators.encode import Vocabulary
from clinmart.operators.frames import (
    categorical_columns,
    complete_rows,
    is_complete,
    nan_to_null,
    unpivot_values,
)
from clinmart.operators.metrics import class_scores
from clinmart.operators.profile import category_counts
from clinmart.operators.split import split_random
from clinmart.session import run_concurrently
from clinmart.sources.scratch import materialize

IMPUTER_TREES = 1000
IMPUTER_ROWS = 5000
IMPUTER_TEST_FRACTION = 0.15


def _vector(features: Sequence[str]) -> Column:
    return F.array(*features).cast("array<double>").alias("features")


def _format_decimals(numbers: pa.Array) -> pa.Array:
    """Format numbers in the shortest positional notation that round-trips, with at least one decimal place."""
    formatted = (
        None if value is None else np.format_float_positional(value, trim="0")
        for value in numbers.to_pylist()
    )
    return pa.array(formatted, pa.string())


@dataclass(frozen=True)
class ForestImputer:
    """Fitted imputer with one forest per `learned` target, a shared vocabulary and the distinct `complete` rows."""

    features: Sequence[str]
    targets: Sequence[str]
    complete: DataFrame
    is_test: Column
    vocabulary: Vocabulary
    learned: Sequence[str]
    classify: Classifier
    regions: Regions | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        targets: Sequence[str],
        trees: int = IMPUTER_TREES,
        test_fraction: float = IMPUTER_TEST_FRACTION,
        seed: int = SEED,
        max_rows: int = IMPUTER_ROWS,
    ) -> "ForestImputer":
        """Train on the distinct rows of `df` with no missing values, holding out `test_fraction` of the keys.

        The forests are trained on at most `max_rows` of those rows and can predict every class among them.
        """
        spark = df.sparkSession
        complete_df = materialize(complete_rows(df).distinct())
        split = split_random(
            complete_df.select(key).distinct(), key, test_fraction, seed
        )
        train_df = complete_df.filter(~split.is_test)
        vocabulary = Vocabulary.fit(train_df, categorical_columns(df.select(*features)))
        examples = vocabulary.encode(train_df).select(key, *targets, _vector(features))

        def fit_forest(target: str) -> Forest:
            return Forest.fit(
                examples.withColumn("label", F.col(target)), key, trees, seed, max_rows
            )

        trainable_targets = targets if split.test_rows < split.total_rows else ()
        forests = run_concurrently(
            spark, *[partial(fit_forest, name) for name in trainable_targets]
        )
        interleaved_trees = chain.from_iterable(
            zip(*(forest.trees for forest in forests))
        )
        classify = classifier(spark, forests)
        regions = Regions.of(interleaved_trees, len(features)) if forests else None
        return cls(
            features,
            targets,
            complete_df,
            split.is_test,
            vocabulary,
            trainable_targets,
            classify,
            regions,
        )

    def predict(self, df: DataFrame, gaps_only: bool = False) -> DataFrame:
        """Add the `<target>_predicted` columns and each row's `role` in the fit ('train', 'test' or 'apply').

        If `gaps_only` is set, each target is predicted only where it is missing.
        """
        # Use flat columns and add `role` last to keep the generated code small enough for the JVM to compile.
        aliases = {f"_kept_{name}": name for name in df.columns}
        aliased_df = nan_to_null(df).select(
            *[F.col(name).alias(alias) for alias, name in aliases.items()],
            *self.features,
        )
        encoded_df = (
            self.vocabulary.encode(aliased_df)
            .select(*aliases, _vector(self.features))
            .withColumnsRenamed(aliases)
        )
        if self.regions:
            encoded_df = self.regions.gather(encoded_df)
        needs_prediction = [F.isnull(name) | (not gaps_only) for name in self.learned]
        classes = dict.fromkeys(self.targets, F.lit(None))
        classes.update(
            zip(self.learned, self.classify(F.col("features"), needs_prediction))
        )
        predictions = {
            f"{name}_predicted": classes[name].cast(df.schema[name].dataType)
            for name in self.targets
        }
        role = (
            F.when(~is_complete(self.complete), "apply")
            .when(self.is_test, "test")
            .otherwise("train")
        )
        return encoded_df.withColumns({"role": role, **predictions}).drop("features")

    def fill(self, predictions_df: DataFrame) -> DataFrame:
        """Fill null targets in the output of `predict` with their predictions, leaving observed values unchanged."""
        return predictions_df.withColumns(
            {name: F.coalesce(name, f"{name}_predicted") for name in self.targets}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing target values, running the forests only on rows with a missing target."""
        has_targets = is_complete(df.select(*self.targets))
        imputed_df = self.fill(
            self.predict(df.filter(~has_targets), gaps_only=True)
        ).select(*df.columns)
        return nan_to_null(df.filter(has_targets)).unionByName(imputed_df)

    def quality(self) -> DataFrame:
        """Return complete-row counts and test metrics per `target` and class, plus each target's test accuracy."""

        def pair_labels(name: str) -> Column:
            dtype = self.complete.schema[name].dataType
            actual, predicted = (
                category_text(F.col(column), dtype)
                for column in (name, f"{name}_predicted")
            )
            return F.struct(actual.alias("actual"), predicted.alias("guess"))

        test_df = unpivot_values(
            self.predict(self.complete.filter(self.is_test)),
            {name: pair_labels(name) for name in self.targets},
        )
        pairs_df = test_df.selectExpr("column_name AS target", "value.*")
        scores_df = materialize(class_scores(pairs_df, "actual", "guess", ["target"]))
        accuracy_df = scores_df.groupBy("target").agg(
            ratio_or_zero(F.sum("correct"), F.sum("support")).alias("accuracy")
        )
        class_counts_df = category_counts(self.complete, self.targets).toDF(
            "target", "class_name", "complete_rows"
        )
        per_class_df = class_counts_df.join(scores_df, ["target", "class_name"], "left")
        report_df = (
            per_class_df.join(accuracy_df, "target", "left")
            .select(*per_class_df.columns, "accuracy")
            .fillna(0)
        )
        is_double = F.col("target").isin(
            [name for name, dtype in self.complete.dtypes if dtype == "double"]
        )
        decimal_text = F.arrow_udf(_format_decimals, "string")(
            F.when(is_double, F.col("class_name").try_cast("double"))
        )
        return report_df.withColumn(
            "class_name", F.coalesce(decimal_text, "class_name")
        )
