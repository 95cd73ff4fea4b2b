from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clinmart import session
from clinmart.operators.frames import create_local_df
from clinmart.plans import ingestion, ingestion_sql
from clinmart.session import run_concurrently
from clinmart.sources import csv, deliveries, tables
from clinmart.sources.deliveries import HEADER, parse_lines
from clinmart.sources.files import StoragePath
from clinmart.sources.scratch import materialize, scratch_path, scratch_scope
from tests.awkward import CHOICES, GOOD_LINE, LINES, write_tables
from tests.helpers import assert_same_rows, collect_column, run_sql, setting


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 99, id, raise_error('halt')) AS id"
    )


def test_append_is_atomic_and_named_batches_are_idempotent(spark, output):
    for _ in range(2):
        tables.append_batch(spark.range(3), output, "numbers", batch="first")
    with pytest.raises(Exception, match="halt"):
        tables.append_batch(make_failing_df(spark), output, "numbers")
    snapshot_df = tables.read_table(spark, output, "numbers")
    tables.append_batch(spark.range(2), output, "numbers")
    assert (
        snapshot_df.count(),
        tables.read_table(spark, output, "numbers").count(),
    ) == (3, 5)


def test_publish_replaces_tables_atomically(spark, output):
    tables.publish(spark, output, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="halt"):
        tables.publish(
            spark, output, {"a": spark.range(5), "b": make_failing_df(spark)}
        )
    assert [tables.read_table(spark, output, name).count() for name in "ab"] == [1, 2]
    tables.publish(
        spark, output, {"a": spark.range(7).toDF("renamed"), "b": spark.range(0)}
    )
    assert [tables.read_table(spark, output, name).count() for name in "ab"] == [7, 0]
    assert tables.read_table(spark, output, "a").columns == ["renamed"]


@pytest.mark.parametrize("names", [[], ["a, b", "bệnh viện", "line\nbreak"]])
def test_storage_path_lists_child_names(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()
    assert StoragePath(spark, str(tmp_path)).children() == names


def test_only_small_tables_are_repartitioned(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "100% of one site")
    spark.range(100).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert session.repartition_if_needed(df) is not df
    monkeypatch.setattr(session, "SCAN_BYTES", 1)
    assert session.repartition_if_needed(df) is df


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_csv_round_trip_preserves_values(spark, output):
    texts = [text for text in CHOICES["origin"] if text]
    texts += [" ", "\t", "\n", "\r", "end\r", '""', '\\"', "a\x00b", "x" * 50_000]
    numbers = [0.1 + 0.2, -1e-300, 1e22, float("inf")]
    timestamp = datetime(2023, 11, 5, 9, 30, 1, tzinfo=timezone.utc)
    rows = [
        (text, numbers[index % 4], timestamp, text) for index, text in enumerate(texts)
    ] + [(None,) * 4]
    df = create_local_df(
        spark, rows, "first string, number double, at timestamp, last string"
    )
    csv.write_csv(df, output)
    assert_same_rows(csv.read_csv(spark, output, df.schema), df)
    assert any(
        "2023-11-05 09:30:01" in part_file.read_text()
        for part_file in Path(output).glob("*.csv")
    )


def test_inferred_type_fits_all_column_values(spark):
    cases = {
        "whole": (["1", "-20", None], "integer"),
        "pointed": (["1", "2.0", "1.0E10"], "float"),
        "flags": (["TRUE", "false", None], "boolean"),
        "mixed": (["1", "true", None], "text"),
        "padded": (["1", " 2", None], "text"),
        "no.values": ([None] * 3, "text"),
    }
    schema = ", ".join(f"`{name}` string" for name in cases)
    df = create_local_df(spark, zip(*(values for values, _ in cases.values())), schema)
    actual = {row.column_name: row.kind for row in csv.infer_column_types(df).collect()}
    assert actual == {name: expected_type for name, (_, expected_type) in cases.items()}


def test_parse_lines_assigns_status_and_reject_reason(spark):
    lines = [*LINES, (GOOD_LINE.replace("145", "9" * 400), "bad_value", "trestbps")]
    parsed = parse_lines(
        create_local_df(spark, [(text,) for text, *_ in lines], "line_text string")
    ).collect()
    assert [
        (row.line_text, row.reason or row.status, row.bad_column) for row in parsed
    ] == lines
    quoted_row = next(row for row in parsed if row.id == 9)
    assert (quoted_row.age, quoted_row.sex, quoted_row.fbs) == (None, None, True)
    assert (quoted_row.dataset, quoted_row.thal) == (' St "Ann", East ', '"')


def test_csv_ingest_reads_plain_files_and_overwrites_on_rerun(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The files and the malformed line are synthetic test data.
    (input_dir / "from windows+1.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{GOOD_LINE}\r\nbroken\r\n".encode()
    )
    (input_dir / "unix.csv").write_bytes(f"{HEADER}\n{GOOD_LINE}".encode())
    for _ in range(2):
        typed_df = ingestion.csv_ingest(spark, str(input_dir), output)
        assert sorted(collect_column(typed_df, "file_name")) == [
            "from windows+1.csv",
            "unix.csv",
        ]
    quarantined_rows = tables.read_table(spark, output, "quarantine").collect()
    assert list(map(tuple, quarantined_rows)) == [
        ("from windows+1.csv", 3, "field_count", None, "broken")
    ]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    bad_line_numbers = {"a/site.csv": [2, 77, 400], "b/site.csv": [3]}
    for name, line_numbers in bad_line_numbers.items():
        (tmp_path / name).parent.mkdir()
        # The malformed lines are synthetic test data.
        lines = [
            f"broken {name} {n}" if n in line_numbers else GOOD_LINE * (n % 9 > 0)
            for n in range(2, 401)
        ]
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3k"):
        rejected_rows = ingestion.csv_rejects(spark, str(tmp_path)).collect()
    expected = [
        (n, f"broken {name} {n}")
        for name, line_numbers in bad_line_numbers.items()
        for n in line_numbers
    ]
    assert sorted((row.line_no, row.line_text) for row in rejected_rows) == sorted(
        expected
    )


# These files, including their malformed lines, are synthetic test data.
EDGE_CASE_HEADER = 'n,"a.`b`",N,line_no,flag'
UNTYPED_FILES = {
    "one.csv": [
        "",
        EDGE_CASE_HEADER,
        "1,2,x,,TRUE",
        "-20,3, 4,,false",
        "1,2",
        '1,2,"open,,',
        EDGE_CASE_HEADER,
    ],
    "two.csv": ["a.`b`,n,big", "1e3,,9223372036854775808"],
    "twice.csv": ["n,n", "x,y"],
}


def test_csv_load_infers_schema_for_untyped_files(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    for name, lines in UNTYPED_FILES.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
    assert (
        ingestion.csv_load_inferred(spark, str(tmp_path / "inbox"), output).count()
        == 2 * 5 + 3
    )
    typed_df = (
        tables.read_table(spark, output, "rows")
        .orderBy("file_name", "line_no")
        .drop("file_columns")
    )
    assert typed_df.columns[2:] == ["a.`b`", "n", "N_", "big", "line_no_", "flag"]
    assert list(map(tuple, typed_df.collect())) == [
        ("one.csv", 3, 2.0, 1, "x", None, None, True),
        ("one.csv", 4, 3.0, -20, " 4", None, None, False),
        ("two.csv", 2, 1000.0, None, None, 2.0**63, None, None),
    ]
    assert sorted(
        row[:3] for row in tables.read_table(spark, output, "quarantine").collect()
    ) == [
        ("one.csv", 5, "field_count"),
        ("one.csv", 6, "unclosed_quote"),
        ("twice.csv", 1, "bad_header"),
        ("twice.csv", 2, "bad_header"),
    ]


def test_archived_line_numbers_are_preserved_across_gaps_and_parts(
    spark, tmp_path, monkeypatch, empty
):
    monkeypatch.setattr(deliveries, "PART_LINES", 7)
    lines = [
        {"file_name": name, "line_no": 3 * index - 4, "line_text": text}
        for name, file_lines in UNTYPED_FILES.items()
        for index, text in enumerate(file_lines)
    ]
    location = write_tables(tmp_path, {"delivery_lines": lines})
    assert_same_rows(
        ingestion.csv_load_inferred(spark, location),
        run_sql(location, ingestion_sql.CSV_LOAD_INFERRED),
    )
    assert ingestion.csv_load_inferred(spark, empty).isEmpty()
