"""Mix sources to target weights by upsampling or downsampling documents, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.text import unpack_rows, word_count
from clinmart.operators.frames import join_null_safe
from clinmart.operators.ranking import running_totals
from clinmart.operators.sampling import uniform
from clinmart.sources.scratch import materialize, materialize_with_count

# Broadcast-join the sources with the most documents to avoid partition skew from hot keys.
BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence of
    weights assigned round-robin to sources in code-point order, nulls last. A total of `budget` times
    the corpus word count is allocated by weight. Each source is capped at `max_repeats` times its
    own word count, and any excess is redistributed to the other sources.

    A source with a few documents of uneven size can miss its target due to sampling variance, so
    each source tries `seeds` sampling seeds and keeps the one closest to its target.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 42
    seeds: int = 16

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_repeats) < 0
            or self.seeds < 1
        ):
            raise ValueError(
                "a recipe needs weights and a seed, and no negative weight, budget or repeat limit"
            )


def _with_weights(sources: DataFrame, count: int, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    with_sort_key = sources.withColumn(
        "place", F.struct(F.isnull("source").alias("last"), "source")
    )
    ranked = running_totals(with_sort_key, count, [], "place", {"sources": "1"})
    weight_index = (F.col("sources_before") % len(config.weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.get(F.lit([float(w) for w in config.weights]), weight_index).alias("weight"),
    )


def _with_targets(sources: DataFrame, count: int, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: find the words per unit weight at which capped targets sum to the budget.

    Sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as
    the capped set gives a candidate water level, and the solution is the maximum candidate.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(config.max_repeats)
    ).otherwise(0.0)
    capped = materialize(
        sources.withColumns({"cap": cap, "full_at": F.try_divide(cap, "weight")})
    )
    totals = running_totals(
        capped,
        count,
        [],
        "full_at",
        {"cap": "cap", "weight": "weight", "words": "source_size"},
    )
    remaining_budget = F.col("words_total") * float(config.budget) - F.col("cap_before")
    words_per_weight = totals.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.col("weight_total") - F.col("weight_before")
            )
        )
    ).first()[0]
    target = F.least("cap", F.col("weight") * (words_per_weight or 0.0))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return capped.select(*sources.columns, target.alias("target"), rate.alias("rate"))


def _join_sources(rows: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    if count <= BROADCAST_SOURCES:
        return join_null_safe(rows, F.broadcast(sources), ["source"])
    # The broadcast is bounded: at most BROADCAST_SOURCES sources can each exceed 1 / BROADCAST_SOURCES of the documents.
    hot_sources = sources.filter(
        F.col("documents")
        > sources.agg(F.sum("documents")).first()[0] / BROADCAST_SOURCES
    )
    remaining_rows = join_null_safe(
        rows, F.broadcast(hot_sources.select("source")), ["source"], "left_anti"
    )
    return join_null_safe(rows, F.broadcast(hot_sources), ["source"]).unionByName(
        join_null_safe(remaining_rows, sources, ["source"])
    )


def _copy_count(seed: int, attempt: Column) -> Column:
    base_copies = F.floor("rate")
    return (
        base_copies
        + (uniform(seed, attempt, "doc_id") < F.col("rate") - base_copies).cast("long")
    ).cast("int")


def source_rates(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> tuple[DataFrame, int]:
    """Return a DataFrame of per-source sampling rates and the number of sources.

    Columns: `source`, `documents`, `source_size` in words, `weight`, `target`, the sampling `rate`
    and the `attempt` whose sampled word count is closest to the target.
    """
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources, count = materialize_with_count(totals)
    rates = _with_targets(_with_weights(sources, count, config), count, config)

    def evaluate_attempt(attempt: int) -> Column:
        sampled_words = F.sum(F.col("size") * _copy_count(config.seed, F.lit(attempt)))
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(attempt).alias("attempt"),
        )

    best_attempt = F.array_min(F.array(*map(evaluate_attempt, range(config.seeds))))[
        "attempt"
    ].alias("attempt")
    return (
        materialize(
            _join_sources(sizes, rates, count).groupBy(*rates.columns).agg(best_attempt)
        ),
        count,
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of `docs` with its `size`, its source's `source_size` and `target`, and its number of `copies`.

    Each document gets floor(rate) copies, plus one if a hash of its ID is below the fractional part
    of the rate, so results are deterministic across reruns and task retries.

    A null or empty text has size 0, and a source with no words gets no copies. Null is treated as
    its own source. Duplicate rows are all counted and share one random draw, as do rows with a null
    ID. Empty input returns no rows. The four added columns overwrite input columns of the same name.
    """
    rates, count = source_rates(docs, config)
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    copies = _copy_count(config.seed, F.col("attempt")).alias("copies")
    return unpack_rows(
        _join_sources(rows, rates, count).select(
            "row", "size", "source_size", "target", copies
        )
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated by its copy count from `plan_mix`."""
    plan = plan_mix(
        docs.select(F.struct("*").alias("document"), "doc_id", "source", "text"), config
    )
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")
