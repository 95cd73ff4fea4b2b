"""Star schema warehouse: a staging table, seven dimensions and one fact table under a single directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.frames import union_all
from clinmart.schema import FACTS, STAR_TABLES, WAREHOUSE_TABLES
from clinmart.sources.files import StoragePath
from clinmart.sources.scratch import scratch_path
from clinmart.sources.tables import (
    append_batch,
    latest_version_path,
    list_batches,
    publish,
    read_paths,
    table_path,
)

_INHERITED_MANIFEST = "_inherited.json"
_KEY_HIGH_WATER_MARKS = "_highest_keys"


class Warehouse:
    """The warehouse tables at a storage location. Tables are append-only, so assigned keys never change."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.namespace = namespace
        manifest = StoragePath(spark, f"{location}/{_INHERITED_MANIFEST}")
        self._inherited: dict[str, list[str]] = (
            manifest.read_json() if manifest.exists() else {}
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ) -> "Warehouse":
        """Create the nine tables if they do not exist, using scratch space if no location is given.

        With a `namespace`, also register them as external tables in the session catalog.
        """
        location = StoragePath(
            spark, location or scratch_path(spark, "warehouse")
        ).absolute()
        if namespace:
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {{location}}",
                location=location,
            )
        for name, spec in WAREHOUSE_TABLES.items():
            path = table_path(location, name)
            qualified_name = f"`{namespace}`.{name}"
            StoragePath(spark, path).make_folder()
            if namespace and not spark.catalog.tableExists(qualified_name):
                spark.catalog.createTable(
                    qualified_name,
                    path,
                    "parquet",
                    spec.schema,
                    recursiveFileLookup="true",
                )
        return cls(spark, location, namespace)

    @classmethod
    def clone(
        cls,
        spark: SparkSession,
        source: str,
        location: str | None = None,
        tables: Sequence[str] = (*WAREHOUSE_TABLES,),
    ) -> "Warehouse":
        """Create or reopen a shallow clone that can be loaded without modifying `source`.

        Stored rows are immutable, so the clone shares the source's files and stores only its own
        appends. Do not load into the source while the clone is in use.
        """
        location = cls.create(spark, location).location
        manifest = StoragePath(spark, f"{location}/{_INHERITED_MANIFEST}")
        if not manifest.exists():
            source_warehouse = cls(spark, StoragePath(spark, source).absolute())
            manifest.write_json(
                {name: source_warehouse._paths(name) for name in tables}
            )
        return cls(spark, location)

    def _paths(self, name: str) -> list[str]:
        return [*self._inherited.get(name, []), table_path(self.location, name)]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later appends are not visible in the returned DataFrame."""
        return read_paths(
            self.spark, *self._paths(name), schema=WAREHOUSE_TABLES[name].schema
        )

    def batches(self, name: str) -> dict[str, str]:
        """Return a table's batch paths, keyed by names that remain stable if the warehouse is moved."""
        paths = [
            batch
            for path in self._paths(name)
            for batch in list_batches(self.spark, path)
        ]
        return {
            path.removeprefix(f"{table_path(self.location, name)}/"): path
            for path in paths
        }

    def read_together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables, facts first, so a concurrent load cannot expose facts without their dimension rows."""
        return {
            name: self.read(name)
            for name in sorted(names, key=lambda name: name != FACTS)
        }

    def append(
        self,
        name: str,
        rows: DataFrame,
        batch: str | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Conform `rows` to the table's schema and write them with `append_batch`."""
        append_batch(
            rows.to(WAREHOUSE_TABLES[name].schema), self.location, name, batch, check
        )
        if self.namespace:
            self.spark.catalog.refreshTable(f"`{self.namespace}`.{name}")

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Return the row count of each table."""
        rows = union_all(
            self.read(name).select(F.lit(name).alias("name")) for name in names
        )
        return dict.fromkeys(names, 0) | dict(rows.groupBy("name").count().collect())

    def _noted_keys(self) -> dict[str, int]:
        version_path = latest_version_path(
            self.spark, f"{self.location}/{_KEY_HIGH_WATER_MARKS}"
        )
        return (
            StoragePath(self.spark, f"{version_path}/keys.json").read_json()
            if version_path
            else {}
        )

    def note_highest_keys(self, max_keys: dict[str, int]) -> None:
        """Save a `highest_keys` result as high-water marks, so later calls can skip files with no higher keys."""

        def save(spark: SparkSession, path: str) -> None:
            StoragePath(spark, path).write_json(max_keys)

        if max_keys != self._noted_keys():
            publish(
                self.spark,
                f"{self.location}/{_KEY_HIGH_WATER_MARKS}",
                fitted={"keys.json": save},
            )

    def highest_keys(self, names: Sequence[str]) -> dict[str, int]:
        """Return the maximum key in use for each table, with a floor of 0.

        Foreign keys in the fact table are included, so a new member never reuses an orphaned fact's key.
        """
        high_water_marks = self._noted_keys()
        table_by_key = {WAREHOUSE_TABLES[name].key: name for name in names}
        lower_bounds = {
            key: high_water_marks.get(name, 0) for key, name in table_by_key.items()
        }

        def read_higher_keys(name: str, *keys: str) -> DataFrame:
            return (
                self.read(name)
                .select(*keys)
                .filter(" OR ".join(f"{key} > {lower_bounds[key]}L" for key in keys))
            )

        key_dfs = [read_higher_keys(name, key) for key, name in table_by_key.items()]
        if foreign_keys := [
            key for key in table_by_key if key in WAREHOUSE_TABLES[FACTS].foreign_keys
        ]:
            key_dfs.append(read_higher_keys(FACTS, *foreign_keys))
        max_keys = (
            union_all(key_dfs)
            .selectExpr(*[f"max({key}) AS {key}" for key in table_by_key])
            .first()
        )
        return {
            name: max(max_keys[key] or 0, lower_bounds[key])
            for key, name in table_by_key.items()
        }

    def facts_with(self, *dimensions: str, optional: Sequence[str] = ()) -> DataFrame:
        """Inner join the fact table to each of `dimensions` to add their attributes.

        `optional` dimensions are left joined, so unmatched facts are kept with null attributes.
        """
        joined = self.read(FACTS)
        for name in (*dimensions, *optional):
            attributes = self.read(name).drop("created_at")
            joined = joined.join(
                attributes,
                WAREHOUSE_TABLES[name].key,
                "left" if name in optional else "inner",
            )
        return joined

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run Spark SQL with the star schema tables as temp views, binding `parameters` to `:name` markers."""
        for name, table in self.read_together(STAR_TABLES).items():
            table.createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)
