"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All but the last return rows of `docs` unchanged,
including any extra columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from clinmart.llm.arrays import use_small_batches
from clinmart.llm.jobs import toxicity_model
from clinmart.llm.mixing import mix_sources
from clinmart.llm.near_duplicates import drop_near_duplicates
from clinmart.llm.packing import pack_documents
from clinmart.llm.quality import keep_good, learn_rules
from clinmart.session import repartition_if_needed
from clinmart.sources.scratch import RollingCheckpoint, materialize
from clinmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts get the lowest score."""
    use_small_batches(spark)
    docs = repartition_if_needed(docs)
    return toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the learned decision list, including null and empty texts."""
    return keep_good(docs, learn_rules(docs, read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are not clustered."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Copies keep their `doc_id`."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into sequences of 2048 token ids."""
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed to shared scratch space and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with RollingCheckpoint() as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
