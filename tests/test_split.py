import math

import pytest
from clinmart.plans import features
from tests.helpers import read_pandas


def test_train_test_splits_have_exact_sizes(spark, folder):
    id_count = read_pandas(folder)["id"].nunique()
    random_pdf = features.split_random(spark, folder).toArrow().to_pandas()
    assert {len(random_pdf), *random_pdf["total_rows"]} == {id_count}
    assert {random_pdf["is_test"].sum(), *random_pdf["test_rows"]} == {
        -(-id_count * 15 // 100)
    }

    stratified_pdf = features.split_stratified(spark, folder).toArrow().to_pandas()
    assert (len(stratified_pdf), stratified_pdf["is_test"].sum()) == (
        id_count,
        -(-id_count // 5),
    )
    for _, class_pdf in stratified_pdf.groupby("label"):
        assert set(class_pdf["class_rows"]) == {len(class_pdf)}
        assert set(class_pdf["class_test_rows"]) == {class_pdf["is_test"].sum()}
        assert (
            abs(
                class_pdf["is_test"].sum()
                - stratified_pdf["is_test"].mean() * len(class_pdf)
            )
            < 1
        )


@pytest.mark.parametrize(
    "job, share, room",
    [(features.split_random, 0.15, 2), (features.split_stratified, 0.2, 2.5)],
)
def test_splits_are_unbiased_across_sites_and_id_ranges(
    spark, medium, job, share, room
):
    split_pdf = (
        job(spark, medium)
        .toArrow()
        .to_pandas()
        .merge(read_pandas(medium).drop_duplicates("id"))
    )
    for group_keys in (
        split_pdf["dataset"],
        (split_pdf["id"].rank() - 1) * 10 // len(split_pdf),
    ):
        counts = split_pdf.groupby(group_keys)["is_test"].agg(["sum", "size"])
        assert (
            (counts["sum"] - share * counts["size"]).abs()
            <= room * counts["size"] ** 0.5 + 1
        ).all()
