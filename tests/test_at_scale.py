"""Simulate cluster-only conditions on small tables: skewed shuffles and executor loss."""

import random

import pytest
from clinmart.operators.ranking import number_rows
from clinmart.schema import FACTS, PATIENTS
from tests.awkward import make_edge_case_tables, write_tables
from tests.helpers import assert_same_rows

# Lower the thresholds so that Spark treats a few thousand rows as a large dataset.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}

UNOPTIMIZED_SETTINGS = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.ansi.enabled": False,
}


@pytest.fixture(scope="module")
def hot(tmp_path_factory) -> str:
    """Skewed synthetic tables: one patient has a third of the facts, and a third of assessments differ only by id."""
    rng = random.Random(1)
    tables = make_edge_case_tables()
    repeated_row = tables["assessments"][0] | {"chol": 0.0}
    tables[PATIENTS] = [
        rng.choice(tables[PATIENTS]) | {"patient_key": key} for key in range(9000)
    ]
    tables[FACTS] = [
        rng.choice(tables[FACTS]) | {"fact_id": n, "patient_key": n if n % 3 else 1}
        for n in range(9000)
    ]
    tables["assessments"] = [
        (
            rng.choice(tables["assessments"]) | {"thalch": float(rng.randrange(200))}
            if n % 3
            else repeated_row
        )
        | {"id": n}
        for n in range(3000)
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), tables, row_group_size=300)


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop cached blocks, as Spark does when their executors are lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df, _ = number_rows(spark.range(5000).repartition(5), "key")
    before = numbered_df.select("*").toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(numbered_df, before)
