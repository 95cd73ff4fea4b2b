"""Per-document text statistics and the features used by quality rules. No shuffle is required."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.text import WORD_PATTERN, let, null_to_empty, with_fields, words

REPEAT_WINDOW = 8

# Character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_shouts": r"[!?]",
    "n_stops": r"[.,;:]",
}
# Most characters match none of these classes, so stripping them first leaves much less text to scan.
_IGNORED_CHARS_PATTERN = r"[a-z\x20]+"

# Feature definitions, as SQL expressions over the count columns.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    # Herdan's C. The plain type-token ratio decreases with length, so a rule on it would reject long texts.
    "vocabulary_richness": "ln(n_distinct_words + 1) / ln(greatest(n_words, 1) + 1)",
}


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the start positions in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _repeated_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["words"] == F.get(ordered, i - 1)["words"]) | (
            window["words"] == F.get(ordered, i + 1)["words"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_words_in_repeats(windows: Column) -> Column:
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("words"), i.alias("start"))
    )
    covered_count = let(
        let(F.sort_array(indexed_windows), _repeated_starts), _count_covered_words
    )
    # Most texts have no duplicate windows, and a hash-based check detects that faster than a sort.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        covered_count
    )


def _repeated_word_count(tokens: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(tokens, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(windows, _count_words_in_repeats)
    ).otherwise(0)


def _text_counts(parts: Column) -> Column:
    tokens = parts["tokens"]
    lines = parts["lines"]
    filtered_chars = parts["marks"]
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_repeat_words": _repeated_word_count(tokens),
        "n_stutters": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count(filtered_chars, F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed from `text`. All counts are 0 for null or empty text.

    * `n_words`, `n_distinct_words` and `word_chars`: total words, distinct words and code points in words;
    * `n_repeat_words`: words in any repeated eight-word window, including its first occurrence;
    * `n_stutters`: words identical to the previous word;
    * `n_lines` and `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line;
    * `n_symbols`, `n_capitals`, `n_digits`, `n_shouts` (`!?`) and `n_stops` (`.,;:`): character class counts.
    """
    text = null_to_empty("text")
    parts = F.struct(
        words(text).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _IGNORED_CHARS_PATTERN, "").alias("marks"),
    )
    return with_fields(docs, let(parts, _text_counts))
