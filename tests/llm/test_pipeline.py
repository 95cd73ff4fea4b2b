import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinmart.operators.frames import create_local_df
from clinmart.sources.scratch import materialize
from tests.helpers import collect_column, read_pandas, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, with_extra_columns

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a labels directory and documents, clean for doc_id < 200. Toxic and low-quality texts are synthetic."""
    rng = random.Random(1)
    clean = [" ".join(random_words(rng, 80)) for _ in range(199)] + [
        " ".join(random_words(rng, 30_000, 5000))
    ]
    toxic = [
        " ".join(
            [*random_words(rng, 40), "grubnik snarfel wazzock", *random_words(rng, 40)]
        )
        for _ in range(50)
    ]
    low_quality = ["### ".join(random_words(rng, 80)) for _ in range(50)]
    duplicates = [
        f"{text} read more" if i % 2 else text for i, text in enumerate(clean[:50])
    ]
    texts = [*clean, *toxic, *low_quality, *duplicates, *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[60], (None, " ".join(random_words(rng, 80)), "a")]
    labels = [
        (doc_id, int(not 250 <= doc_id < 300), int(200 <= doc_id < 250))
        for doc_id in range(0, 300, 2)
    ]
    data_dir = str(tmp_path_factory.mktemp("planted"))
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return data_dir, with_extra_columns(
        create_local_df(spark, rows, SCHEMA), "score", "kept", "size", "copies", "ids"
    )


def test_each_stage_removes_expected_documents(spark, planted):
    data_dir, docs = planted
    clean_ids = {*range(200), None}
    low_quality_ids = {*range(250, 300)}
    duplicate_ids = {*range(300, 350)}
    edge_case_ids = {*range(350, 360)}
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == planted[1].columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = collect_column(
            docs.where(F.col("start") == 0) if name == "packing" else docs, "doc_id"
        )
    assert (
        set(ids_by_stage["toxicity"])
        == clean_ids | low_quality_ids | duplicate_ids | edge_case_ids
    )
    assert set(ids_by_stage["quality_rules"]) == clean_ids | duplicate_ids
    assert set(ids_by_stage["near_duplicates"]) == clean_ids and len(
        ids_by_stage["near_duplicates"]
    ) == len(clean_ids)
    assert set(ids_by_stage["mixing"]) <= clean_ids and len(
        ids_by_stage["mixing"]
    ) > len(clean_ids)
    assert sorted(ids_by_stage["packing"], key=str) == sorted(
        ids_by_stage["mixing"], key=str
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, planted, name, stage):
    assert stage(spark, create_local_df(spark, [], SCHEMA), planted[0]).isEmpty()


def test_pipeline_packs_deduplicated_texts_without_truncation(spark, small):
    pieces = to_pandas(corpus_pipeline.run(spark, small))
    packed_docs = read_pandas(small, "documents").merge(
        pieces[["doc_id"]].drop_duplicates()
    )
    assert len(packed_docs) > 100 and packed_docs["text"].is_unique
    assert pieces["length"].sum() == pieces[pieces["start"] == 0]["doc_tokens"].sum()
