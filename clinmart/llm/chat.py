"""Deduplicate chat logs to their maximal conversations and render them, using only DataFrame functions.

Chat services log the full history with every request, so a conversation produces one snapshot per
reply, each a prefix of the next. Training on all of them would repeat the early turns.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.text import null_to_empty
from clinmart.operators.frames import broadcast_if_small
from clinmart.operators.ranking import running_totals
from clinmart.sources.scratch import materialize, materialize_with_count

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`.

    Any `markers` inside roles and texts are replaced with U+FFFD to prevent special-token injection.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def defuse(self, value: Column) -> Column:
        return (
            F.regexp_replace(value, "|".join(map(re.escape, self.markers)), "�")
            if self.markers
            else value
        )


def _normalize_messages(turns: DataFrame) -> DataFrame:
    """Normalize turns to `conv_id`, `role`, `text` and `place`, the sort key within a conversation."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    digests = [
        F.xxhash64(F.lit(seed), role, text).alias(f"digest_{seed}") for seed in (1, 2)
    ]
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *digests)
    valid_turns = turns.filter(F.isnotnull("conv_id"))
    return valid_turns.select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )


def _number_turns(messages: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`conv_id`, `place`) rows with `turns_before` and `turns_total`, plus the row count."""
    turn_keys, count = materialize_with_count(
        messages.select("conv_id", "place").distinct()
    )
    return (
        materialize(
            running_totals(turn_keys, count, ["conv_id"], "place", {"turns": "1"})
        ),
        count,
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit `prefix` hash of the conversation up to each turn; `whole` flags the last turn.

    The rolling hash is a running sum of hashes of each turn's position, role and text. Turn numbers
    are used only for ordering. No text is shuffled, and a very long conversation spans many tasks.
    """
    numbered, count = _number_turns(_normalize_messages(turns))
    terms = {
        f"sum_{seed}": f"cast(xxhash64(turns_before, place.digest_{seed}) as decimal(28))"
        for seed in (1, 2)
    }
    totals = running_totals(numbered, count, ["conv_id"], "turns_before", terms)
    prefix = F.struct(
        *[F.expr(f"{name}_before + {term}").alias(name) for name, term in terms.items()]
    )
    return totals.select(
        "conv_id",
        prefix.alias("prefix"),
        F.expr("turns_before + 1 = turns_total").alias("whole"),
    )


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and return the remaining rows unchanged.

    Among exact duplicates, the smallest `conv_id` is kept. Rows with a null `conv_id` are dropped.
    See `render_conversations` for how turns are ordered and compared.
    """
    prefixes = materialize(prefix_hashes(turns))
    distinct = (
        prefixes.filter("whole")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter("not whole").select("prefix").distinct()
    maximal_ids, count = materialize_with_count(
        distinct.join(proper_prefixes, "prefix", "left_anti").select("conv_id")
    )
    rows = turns.select(F.struct("*").alias("row"), "conv_id")
    return rows.join(
        broadcast_if_small(maximal_ids, count), "conv_id", "left_semi"
    ).select("row.*")


def _trained_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["end"] + F.length(message["head"])
        length = F.length(message["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(
            message["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return F.aggregate(messages, initial, accumulate_spans)["spans"]


def _assign_parts(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add a `part` column. Turns are numbered only for conversations with more than `part_turns` rows."""
    row_counts = messages.groupBy("conv_id").count()
    oversized_ids, count = materialize_with_count(
        row_counts.filter(F.col("count") > part_turns).select("conv_id")
    )
    single_part = messages.withColumn("part", F.lit(0).cast("long"))
    if not count:
        return single_part
    oversized_ids = broadcast_if_small(oversized_ids, count)
    oversized = messages.join(oversized_ids, "conv_id", "left_semi")
    parts = _number_turns(oversized)[0].selectExpr(
        "conv_id", "place", f"turns_before div {int(part_turns)} AS part"
    )
    multi_part = oversized.distinct().join(parts, ["conv_id", "place"])
    return single_part.join(oversized_ids, "conv_id", "left_anti").unionByName(
        multi_part
    )


def render_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render conversations as training text: `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    Spans use zero-based character offsets and cover the trained role's text and closing marker.
    Each conversation yields one row with `part` 0. Those longer than `part_turns` turns are split
    into parts of at most that size, so that no row or task has to hold an oversized conversation.

    Turns are sorted by turn number (gaps allowed, nulls last), with ties broken by content hash.
    Duplicate rows count as one turn. A null text becomes empty and a null role becomes `unknown`.
    Extra columns and rows with a null `conv_id` are dropped. Empty input yields no rows.
    """
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")
    message = F.struct(
        "place",
        F.concat(
            F.lit(template.opening),
            template.defuse(F.col("role")),
            F.lit(template.separator),
        ).alias("head"),
        F.concat(template.defuse(F.col("text")), F.lit(template.closing)).alias("body"),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    with_parts = _assign_parts(_normalize_messages(turns), part_turns)
    grouped = with_parts.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(message)).alias("messages")
    )
    return grouped.select(
        "conv_id",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(
            F.transform("messages", lambda turn: F.concat(turn["head"], turn["body"])),
            "",
        ).alias("text"),
        _trained_spans(F.col("messages")).alias("trained_spans"),
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Deduplicate the snapshots in a chat log and render the remaining conversations."""
    return render_conversations(deduplicate_snapshots(turns), template)
