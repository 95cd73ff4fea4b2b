"""Labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.operators.frames import broadcast_if_small
from clinmart.operators.sampling import bounded_sample
from clinmart.sources.scratch import materialize


def labelled_texts(
    docs: DataFrame, labels: DataFrame, is_positive: Column, limit: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `text` and `positive` for at most `limit` labelled ids, sampled by seeded hash.

    Labels with a null id, a null value or no matching document are ignored. An id with several
    labels is positive if any of them is.
    """
    valid_labels = labels.select("doc_id", is_positive.alias("positive")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("positive").alias("positive"))
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", limit, seed)
    return docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, limit), "doc_id"
    )
