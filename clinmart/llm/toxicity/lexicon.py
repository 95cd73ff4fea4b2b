"""Per-token toxicity scores, computed as log-odds under Dirichlet priors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinmart.llm.arrays import TokenizedTexts, split_words

# Token scores are integers, in thousandths of a nat.
SCORE_SCALE = 1000

# Prior weight as a document pseudocount, and the prefix length that inflected forms are assumed to share.
PRIOR_DOCUMENTS = 5.0
STEM_LETTERS = 5
# Log-odds up to this magnitude are attributed to topic and language and treated as 0.
NEUTRAL_LOG_ODDS = 1.75
# Per-token penalty, so that a passage ends where toxic tokens become sparse.
TOKEN_COST = 0.01

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of letters and digits in any script."""
    words = split_words(texts, _SEPARATORS)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    tokens = pc.replace_substring_regex(
        lowercased, r"[\p{P}\p{Z}\p{C}]+", ""
    ).dictionary_encode()
    return replace(
        words,
        vocabulary=tokens.dictionary,
        codes=tokens.indices.to_numpy()[words.codes],
    )


def _stems(tokens: pa.Array) -> pa.Array:
    """Stem tokens by prefix. Short words get their own stem so common ones don't bias longer words with that prefix."""
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, STEM_LETTERS), "-", ""
    )
    return pc.if_else(
        pc.greater(pc.utf8_length(tokens), STEM_LETTERS), prefixes, tokens
    )


def _smoothed_toxic_rate(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    return (counts[:, 1] + PRIOR_DOCUMENTS * prior) / (
        counts.sum(axis=1) + PRIOR_DOCUMENTS
    )


def _compute_token_scores(counts: np.ndarray, stem_indices: np.ndarray) -> np.ndarray:
    """Compute scores from (clean, toxic) counts: tokens first, then stems, then a fallback for unknown stems.

    A stem's prior is the corpus-wide toxic rate. A token's prior comes from the other tokens with its stem.
    """
    base_rate = (counts[:, 1].sum() + 1) / (counts.sum() + 2)
    stem_counts = np.column_stack(
        [np.bincount(stem_indices, column) for column in counts.T]
    )
    token_rates = _smoothed_toxic_rate(
        counts, _smoothed_toxic_rate(stem_counts[stem_indices] - counts, base_rate)
    )
    rates = np.concatenate(
        (token_rates, _smoothed_toxic_rate(stem_counts, base_rate), [base_rate])
    )
    log_odds = np.log(rates / (1 - rates)) - np.log(base_rate / (1 - base_rate))
    soft_thresholded = np.sign(log_odds) * np.maximum(
        np.abs(log_odds) - NEUTRAL_LOG_ODDS, 0
    )
    return np.rint((soft_thresholded - TOKEN_COST) * SCORE_SCALE).astype(np.int32)


@dataclass(frozen=True)
class Lexicon:
    """Token score lookup. Row f of `scores` is fitted with fold f held out, and the last row on all folds."""

    tokens: pa.Array
    stems: pa.Array
    scores: np.ndarray

    @classmethod
    def from_counts(cls, tokens: pa.Array, counts: np.ndarray) -> "Lexicon":
        """Build a lexicon from document frequencies indexed as `counts[token, fold, label]`."""
        stems = _stems(tokens).dictionary_encode()
        total = counts.sum(axis=1)
        subsets = [*(total - counts[:, fold] for fold in range(counts.shape[1])), total]
        return cls(
            tokens,
            stems.dictionary,
            np.stack(
                [
                    _compute_token_scores(subset, stems.indices.to_numpy())
                    for subset in subsets
                ]
            ),
        )

    def score(self, words: TokenizedTexts, folds: np.ndarray | int = -1) -> np.ndarray:
        """Return the score of each word, falling back to the stem's score for out-of-vocabulary words."""
        stem_indices = pc.index_in(_stems(words.vocabulary), self.stems).fill_null(
            len(self.stems)
        )
        score_indices = pc.coalesce(
            pc.index_in(words.vocabulary, self.tokens),
            pc.add(stem_indices, len(self.tokens)),
        )
        return self.scores[folds, score_indices.to_numpy()[words.codes]]
