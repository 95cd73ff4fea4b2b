"""Label encoding and one-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.functions import category_text, position_in
from clinmart.operators.frames import nan_to_null
from clinmart.operators.profile import category_counts
from clinmart.operators.ranking import running_totals
from clinmart.sources.files import StoragePath
from clinmart.sources.scratch import materialize, materialize_with_count
from clinmart.sources.tables import read_table, table_path

# Label for missing values when they are encoded as a category.
NULL_LABEL = "nan"

# Columns with up to this many categories are encoded with an inline expression; the rest use a join.
INLINE_CATEGORIES = 64


@dataclass(frozen=True)
class Categories:
    """Driver-side column metadata: cardinality (`size`), the `mode` code and, at low cardinality, all labels (`texts`)."""

    size: int = 0
    mode: int = 0
    texts: Sequence[str] = ()

    @property
    def is_inline(self) -> bool:
        """Whether `texts` contains every category, so the column can be encoded without a join."""
        return len(self.texts) == self.size


def _texts(df: DataFrame, columns: Sequence[str], gap_is_class: bool) -> DataFrame:
    label_exprs = {
        name: category_text(F.col(name), df.schema[name].dataType) for name in columns
    }
    labels_df = nan_to_null(df).withColumns(label_exprs)
    return labels_df.fillna(NULL_LABEL, list(columns)) if gap_is_class else labels_df


@dataclass(frozen=True)
class Vocabulary:
    """Maps each column's categories to zero-based codes in code-point order. `table` holds the full mapping."""

    table: DataFrame
    columns: dict[str, Categories]
    gap_is_class: bool

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], gap_is_class: bool = False
    ) -> "Vocabulary":
        """Fit the vocabulary for all `columns` in a single scan."""
        counts = category_counts(_texts(df, columns, gap_is_class), columns).dropna()
        table = running_totals(
            *materialize_with_count(counts), ["column_name"], "value", {"codes": "1"}
        ).selectExpr(
            "column_name", "value AS category", "int(codes_before) AS code", "row_count"
        )
        metadata_df = table.groupBy("column_name").agg(
            F.count("*"),
            F.expr("max_by(code, (row_count, -code))"),
            F.expr(
                f"sort_array(collect_list(category) FILTER (WHERE code < {INLINE_CATEGORIES}))"
            ),
        )
        categories_by_column = {
            name: Categories(*fields) for name, *fields in metadata_df.collect()
        }
        if not all(
            categories.is_inline for categories in categories_by_column.values()
        ):
            table = materialize(table)
        return cls(
            table,
            {name: categories_by_column.get(name, Categories()) for name in columns},
            gap_is_class,
        )

    def encode(self, df: DataFrame, fill_gaps: bool = False) -> DataFrame:
        """Label-encode the fitted columns that are present in `df`.

        Unseen categories map to the last code plus one. So do missing values, unless they are
        encoded as a category or `fill_gaps` imputes them with the mode.
        """
        columns = [name for name in self.columns if name in df.columns]
        labels_df = _texts(df, columns, self.gap_is_class)
        code_exprs = {}
        for name in columns:
            categories = self.columns[name]
            if categories.is_inline:
                code = position_in(F.col(name), categories.texts)
            else:
                lookup_df = self.table.filter(F.col("column_name") == name).select(
                    "category", "code"
                )
                labels_df = labels_df.join(
                    lookup_df.toDF(name, f"_{name}_code"), name, "left"
                )
                code = F.col(f"_{name}_code")
            fallback_code = F.when(
                F.isnull(name) & F.lit(fill_gaps), categories.mode
            ).otherwise(categories.size)
            code_exprs[name] = F.coalesce(code, fallback_code).cast("int")
        return labels_df.withColumns(code_exprs).select(*df.columns)

    def indicators(self) -> Column:
        """Build a concatenated one-hot array from the label-encoded columns. Unseen categories map to all zeros."""

        def build_one_hot_sql(name: str, categories: Categories) -> str:
            if categories.is_inline:
                return f"array({', '.join(f'int(`{name}` = {code})' for code in range(categories.size))})"
            return f"slice(concat(array_repeat(0, `{name}`), array(1), array_repeat(0, {categories.size})), 1, {categories.size})"

        arrays_sql = ", ".join(
            build_one_hot_sql(name, categories)
            for name, categories in self.columns.items()
        )
        return F.expr(f"concat({arrays_sql})").cast("array<int>")

    def layout(self) -> DataFrame:
        """Return the `column_name` and `category` at each zero-based `position` of the one-hot array."""
        offset, start = F.lit(None), 0
        for name, categories in self.columns.items():
            offset = F.when(F.col("column_name") == name, start).otherwise(offset)
            start += categories.size
        return self.table.select(
            (offset + F.col("code")).alias("position"), "column_name", "category"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.parquet(table_path(path, "categories"))
        columns = {
            name: asdict(categories) for name, categories in self.columns.items()
        }
        state = {"columns": columns, "gap_is_class": self.gap_is_class}
        StoragePath(spark, f"{path}/vocabulary.json").write_json(state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        state = StoragePath(spark, f"{path}/vocabulary.json").read_json()
        columns = {
            name: Categories(**fields) for name, fields in state["columns"].items()
        }
        return cls(
            read_table(spark, path, "categories"), columns, state["gap_is_class"]
        )
