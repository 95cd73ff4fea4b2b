"""Jobs that apply the corpus operators to the tables in a folder and return a summary of the full result.

The input tables are `documents`, `labels`, `conversations` and `embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.arrays import use_small_batches
from clinmart.llm.chat import format_chats
from clinmart.llm.language_model import fit_language_model
from clinmart.llm.licenses import BASE_SIGNATURES, scan_licenses
from clinmart.llm.mixing import plan_mix
from clinmart.llm.near_duplicates import link_near_duplicates
from clinmart.llm.packing import pack_documents
from clinmart.llm.quality import apply_rules, learn_rules
from clinmart.llm.search import build_index, quantize
from clinmart.llm.sharding import assign_shards, stored_size
from clinmart.llm.text import null_to_empty
from clinmart.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from clinmart.session import repartition_if_needed
from clinmart.sources.scratch import materialize
from clinmart.sources.tables import read_table


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the documents, using two thirds of the folder's labels."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~_in_fold(1, 3))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, holding out a third of the labels for testing."""
    docs = _texts(spark, folder)
    scored = toxicity_model(docs, folder).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted, "passages"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"))
    sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), tokenizer_path=tokenizer_path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    use_small_batches(spark)
    return link_near_duplicates(_texts(spark, folder))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render logged conversations as training text, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, folder, "conversations"))


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is a multiple of `every`."""
    vectors = materialize(quantize(read_table(spark, folder, "embeddings")))
    return build_index(vectors).top_k(vectors.filter(F.col("vec_id") % every == 0), k)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log-probability with a GRU model, holding out a seventh of the corpus for testing."""
    docs = _texts(spark, folder)
    held_out = _in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    count_cols = [
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base rules and learned decision list."""
    docs = _texts(spark, folder)
    evaluated = apply_rules(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def shard_assignments(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = null_to_empty("text")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(digests), shards, F.col("size"), F.col("text_hash")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses mentioned in each document and locate matches of the three base signatures."""

    def join_distinct(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_SIGNATURES)
    )
    scanned = scan_licenses(_texts(spark, folder)).withColumn("base", base_detections)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        join_distinct(F.col("base.label")).alias("base_labels"),
        join_distinct(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )
