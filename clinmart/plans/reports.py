"""OLAP and decision-support reports on the star schema.

Reports count fact rows, so a patient may be counted more than once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.functions import age_band, has_disease, percentage
from clinmart.operators.frames import nan_to_null, create_local_df, union_all
from clinmart.schema import DATES, FACTS, PATIENTS, WAREHOUSE_TABLES
from clinmart.session import run_concurrently
from clinmart.warehouse import Warehouse

CANDIDATE_FACTS_PER_ROW = 20

SILENT_DISEASE_BY_SITE = """
SELECT o.origin_name, d.year,
       count(*) AS assessments,
       count(*) FILTER (WHERE f.target_num > 0) AS diseased,
       count(*) FILTER (WHERE f.target_num > 0 AND c.cp_name = 'asymptomatic') AS diseased_without_pain
FROM fact_assessment f
JOIN dim_patient p USING (patient_key)
JOIN dim_origin o USING (origin_key)
JOIN dim_date d USING (date_key)
LEFT JOIN dim_cp c USING (cp_key)
WHERE p.age > 50
GROUP BY o.origin_name, d.year
"""


def _case_count_measures(total: str) -> dict[str, Column]:
    return {
        total: F.count("*"),
        "diseased": F.count_if(has_disease(F.col("target_num"))),
    }


def _mean_measures(column: str) -> dict[str, Column]:
    return {"total": F.count("*"), "measured": F.count(column), "summed": F.sum(column)}


def _age_group() -> Column:
    return age_band(F.col("age")).alias("age_group")


def _aggregate_facts(
    facts_df: DataFrame, group_by: Sequence[str | Column], measures: dict[str, Column]
) -> DataFrame:
    return (
        nan_to_null(facts_df)
        .groupBy(*group_by)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )


def _aggregate_by_dimension(
    warehouse: Warehouse,
    dimension: str,
    group_by: Sequence[str],
    measures: dict[str, Column],
    patient_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate additive measures by dimension attributes.

    Facts are pre-aggregated by join key so that a dimension member with most of the facts does not skew the join.
    """
    join_key = WAREHOUSE_TABLES[dimension].key
    facts_df = (
        warehouse.facts_with(PATIENTS) if patient_columns else warehouse.facts_with()
    )
    joined_df = _aggregate_facts(facts_df, [*patient_columns, join_key], measures).join(
        warehouse.read(dimension), join_key
    )
    totals_df = joined_df.groupBy(*patient_columns, *group_by).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals_df.withColumnRenamed("cp_name", "cp_type")


def with_disease_rate(counts: DataFrame) -> DataFrame:
    """Add `disease_rate`, the percentage of `total_patients` that are `diseased`."""
    return counts.withColumn(
        "disease_rate", percentage(F.col("diseased"), F.col("total_patients"))
    )


def _with_mean(totals_df: DataFrame, output_column: str) -> DataFrame:
    return totals_df.withColumn(output_column, F.try_divide("summed", "measured")).drop(
        "summed"
    )


def rate_by_sex_and_pain(spark: SparkSession, location: str) -> DataFrame:
    """Return the disease rate by sex and chest-pain type, highest first."""
    counts_df = _aggregate_by_dimension(
        Warehouse(spark, location),
        "dim_cp",
        ["cp_name"],
        _case_count_measures("total_patients"),
        ["sex"],
    )
    return with_disease_rate(counts_df).orderBy(
        F.desc("disease_rate"), "sex", "cp_type"
    )


def rate_by_sex(spark: SparkSession, location: str) -> DataFrame:
    """Return the disease rate by sex."""
    facts_df = Warehouse(spark, location).facts_with(PATIENTS)
    return with_disease_rate(
        _aggregate_facts(facts_df, ["sex"], _case_count_measures("total_patients"))
    )


def rate_by_age(spark: SparkSession, location: str) -> DataFrame:
    """Return the disease rate by age in years, as a drill-down from `rate_by_age_band`."""
    facts_df = Warehouse(spark, location).facts_with(PATIENTS)
    return with_disease_rate(
        _aggregate_facts(
            facts_df, ["age", _age_group()], _case_count_measures("total_patients")
        )
    )


def rate_by_pain(spark: SparkSession, location: str) -> DataFrame:
    """Return the disease rate by chest-pain type."""
    warehouse = Warehouse(spark, location)
    return with_disease_rate(
        _aggregate_by_dimension(
            warehouse, "dim_cp", ["cp_name"], _case_count_measures("total_patients")
        )
    )


def rate_by_origin(spark: SparkSession, location: str) -> DataFrame:
    """Return the disease rate by study site."""
    warehouse = Warehouse(spark, location)
    return with_disease_rate(
        _aggregate_by_dimension(
            warehouse,
            "dim_origin",
            ["origin_name"],
            _case_count_measures("total_patients"),
        )
    )


def rate_by_age_band(spark: SparkSession, location: str) -> DataFrame:
    """Return each age band's disease rate and share of all diseased cases, sorted by diseased count descending."""
    bands_df = _aggregate_facts(
        Warehouse(spark, location).facts_with(PATIENTS),
        [_age_group()],
        _case_count_measures("total"),
    )
    # There are at most three bands, so it is safe to collect them into one row alongside the grand total.
    sorted_bands = F.sort_array(
        F.collect_list(F.struct("diseased", "age_group", "total")), asc=False
    )
    return (
        bands_df.agg(
            sorted_bands.alias("bands"), F.sum("diseased").alias("all_diseased")
        )
        .select(F.inline("bands"), "all_diseased")
        .select(
            "age_group",
            "total",
            "diseased",
            percentage(F.col("diseased"), F.col("total"), half_even=True).alias("rate"),
            F.try_divide("diseased", "all_diseased").alias("diseased_share"),
        )
    )


def rollup_sex_age(spark: SparkSession, location: str) -> DataFrame:
    """Roll up case counts by sex and age band (level 0), by sex (level 1) and overall (level 2)."""
    measures = _case_count_measures("total_cases")
    counts_df = _aggregate_facts(
        Warehouse(spark, location).facts_with(PATIENTS), ["sex", _age_group()], measures
    )
    levels_df = counts_df.selectExpr(
        "stack(3, 0, sex, age_group, 1, sex, NULL, 2, NULL, NULL) AS (level, sex, age_group)",
        *measures,
    )
    # Spark's ROLLUP omits the grand total for empty input; this row of zeros guarantees one.
    zero_total_df = create_local_df(
        spark, [(2, None, None, 0, 0)], levels_df.schema.toNullable()
    )
    return (
        levels_df.union(zero_total_df)
        .groupBy("level", "sex", "age_group")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def monthly_cases(spark: SparkSession, location: str) -> DataFrame:
    """Count assessments and diseased cases by calendar month of assessment."""
    return _aggregate_by_dimension(
        Warehouse(spark, location),
        DATES,
        ["year", "month"],
        _case_count_measures("total_cases"),
    )


def avg_chol_by_pain(spark: SparkSession, location: str) -> DataFrame:
    """Return mean cholesterol by chest-pain type, including zero values."""
    totals_df = _aggregate_by_dimension(
        Warehouse(spark, location), "dim_cp", ["cp_name"], _mean_measures("chol")
    )
    return _with_mean(totals_df, "avg_chol")


def avg_chol_by_outcome(spark: SparkSession, location: str) -> DataFrame:
    """Return mean cholesterol by outcome grade, including zero values."""
    totals_df = _aggregate_facts(
        Warehouse(spark, location).facts_with(), ["target_num"], _mean_measures("chol")
    )
    return _with_mean(totals_df, "avg_chol")


def avg_bp_by_age_band(spark: SparkSession, location: str) -> DataFrame:
    """Return mean resting blood pressure by age band, including zero values."""
    totals_df = _aggregate_facts(
        Warehouse(spark, location).facts_with(PATIENTS),
        [_age_group()],
        _mean_measures("trestbps"),
    )
    return _with_mean(totals_df, "avg_trestbps")


def cohort_count(
    spark: SparkSession,
    location: str,
    sex: str = "Male",
    older_than: int = 50,
    pain: str = "asymptomatic",
) -> DataFrame:
    """Count assessments with the given sex and chest-pain type and an age strictly above `older_than`."""
    facts_df = Warehouse(spark, location).facts_with("dim_cp", PATIENTS)
    cohort_df = facts_df.filter(
        (F.col("sex") == sex) & (F.col("age") > older_than) & (F.col("cp_name") == pain)
    )
    return cohort_df.agg(F.count("*").alias("cohort_size"))


def severe_rate(
    spark: SparkSession, location: str, thal: str = "reversable defect"
) -> DataFrame:
    """Return the percentage of assessments with the given `thal` result whose outcome grade is above 1."""
    cohort_df = (
        Warehouse(spark, location)
        .facts_with("dim_thal")
        .filter(F.col("thal_name") == thal)
    )
    counts_df = _aggregate_facts(
        cohort_df,
        [],
        {
            "total": F.count("*"),
            "severe": F.count_if(has_disease(F.col("target_num"), 1)),
        },
    )
    return counts_df.withColumn(
        "relapse_rate", percentage(F.col("severe"), F.col("total"))
    )


def _top_facts_with_patient(
    warehouse: Warehouse, facts_df: DataFrame, order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` facts that have a matching patient, joined to the patient dimension.

    Nearly every fact has a match, so the top-ranked candidates are joined first, which scans the two
    large tables without a shuffle. Falls back to joining all facts if too few candidates match.
    """
    patients_df = warehouse.read(PATIENTS).drop("created_at")

    def join_and_take_top(candidates_df: DataFrame) -> DataFrame:
        return (
            candidates_df.join(patients_df, "patient_key").orderBy(*order).limit(count)
        )

    top_rows = join_and_take_top(
        facts_df.orderBy(*order).limit(CANDIDATE_FACTS_PER_ROW * count)
    ).toArrow()
    return (
        warehouse.spark.createDataFrame(top_rows)
        if len(top_rows) == count
        else join_and_take_top(facts_df)
    )


def top_risk(
    warehouse: Warehouse, count: int = 10, nulls_first: bool = True
) -> DataFrame:
    """Return the top `count` diseased assessments, ranked by ST depression and then blood pressure, descending.

    With `nulls_first`, null readings rank above all other values, as in SQL databases.
    """
    descending = F.desc_nulls_first if nulls_first else F.desc_nulls_last
    order = [descending("oldpeak"), descending("trestbps"), F.asc("fact_id")]
    diseased_df = (
        warehouse.read(FACTS)
        .filter("target_num > 0")
        .withColumnRenamed("target_num", "num")
    )
    facts_df = nan_to_null(
        diseased_df.select(
            "fact_id", "patient_key", "trestbps", "chol", "oldpeak", "num"
        )
    )
    top_df = (
        _top_facts_with_patient(warehouse, facts_df, order, count)
        .orderBy(*order)
        .limit(count)
    )
    return top_df.select(
        F.lit(nulls_first).alias("nulls_first"),
        F.row_number().over(Window.orderBy(*order)).alias("risk_rank"),
        *("fact_id", "age", "sex", "trestbps", "chol", "oldpeak", "num"),
    )


def top_risk_patients(spark: SparkSession, location: str, count: int = 10) -> DataFrame:
    """Return the highest-risk assessments, ranked once with nulls first and once with nulls last."""
    get_top_risk = partial(top_risk, Warehouse(spark, location), count)
    return union_all(
        run_concurrently(
            spark,
            partial(get_top_risk, nulls_first=True),
            partial(get_top_risk, nulls_first=False),
        )
    )


def fact_preview(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Return the first `count` facts with their patient, site and chest-pain type, to spot-check a load."""
    warehouse = Warehouse(spark, location)
    facts_df = warehouse.read(FACTS).select(
        "fact_id", "patient_key", "origin_key", "cp_key", "trestbps", "chol"
    )
    return (
        _top_facts_with_patient(warehouse, facts_df, [F.asc("fact_id")], count)
        .join(warehouse.read("dim_origin"), "origin_key", "left")
        .join(warehouse.read("dim_cp"), "cp_key", "left")
        .select("fact_id", "unique_id", "trestbps", "chol", "origin_name", "cp_name")
        .orderBy("fact_id")
        .limit(count)
    )


def warehouse_adhoc_sql(
    spark: SparkSession, location: str, query: str = SILENT_DISEASE_BY_SITE
) -> DataFrame:
    """Run an ad hoc SQL query against the star schema.

    The default query counts diseased patients over 50 with no chest pain, by site and year.
    """
    return Warehouse(spark, location).sql(query)
