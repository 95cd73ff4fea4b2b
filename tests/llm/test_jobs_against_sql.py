"""Compare the SQL-expressible parts of each job's output with reference SQL, on sample data plus edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinmart import cli
from clinmart.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS

REFERENCE_SQL_BY_JOB = {
    jobs.source_mix: jobs_sql.SOURCE_SIZES,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.rendered_chats: jobs_sql.MAXIMAL_CHATS,
    jobs.nearest_vectors: jobs_sql.NEAREST_VECTORS,
    jobs.language_model_scores: jobs_sql.ADD_ONE_SCORES,
    jobs.quality_verdicts: jobs_sql.BASE_QUALITY,
    jobs.license_findings: jobs_sql.BASE_LICENSE_PHRASES,
}

# These rows, including the license notices and chat turns, are synthetic test data.
NOTICE = "cc-by-nc-sa; not released UNDER the MIT license or the Apache License, Version 2.0, cc by nc"
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, NOTICE], 1)
    ],
    "labels": [{"doc_id": -1}, {"doc_id": -2, "quality": 1}],
    "embeddings": [
        {"vec_id": -100},
        {"vec_id": -200, "embedding": [float("nan")] * 64},
    ],
    "conversations": [
        {
            "conv_id": -length,
            "turn": turn,
            "role": "user",
            "text": None if turn else "hello",
        }
        for length in (1, 2, 3)
        for turn in range(length)
    ],
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, small) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{small}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    expected = run_sql(corpus, REFERENCE_SQL_BY_JOB[job], EDGE_CASE_ROWS)
    assert_same_rows(job(spark, corpus).select(*expected.column_names), expected)


def test_jobs_run_from_cli(spark, corpus, output):
    assert len(cli.discover_jobs([jobs])) == 10
    cli.main(["nearest_vectors", corpus, "--k", "3", "--save-result", output], [jobs])
    expected = run_sql(
        corpus,
        f"SELECT * FROM ({jobs_sql.NEAREST_VECTORS}) WHERE rank <= 3",
        EDGE_CASE_ROWS,
    )
    assert_same_rows(spark.read.parquet(output), expected)
