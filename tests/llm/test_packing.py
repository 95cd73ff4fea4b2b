import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinmart.llm import jobs, tokens
from clinmart.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from clinmart.llm.tokens import Encoder, read_tokenizer
from tests.helpers import get_executed_plan, read_pandas, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_extra_columns


def make_reference_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(read_tokenizer())


def encode_to_lists(encoder, texts):
    offsets, token_ids = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(
        [*"as't1.!é語😀 \n\t\r\x0b\x1c\x85\xa0 　", "  ", "'ll", "<|endoftext|>"]
    )
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.none() | EDGE_CASE_FRAGMENTS.map("".join), min_size=1, max_size=4)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_other_tokenizers_match_reference_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3)
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer_json)
    assert (
        encode_to_lists(encoder, EDGE_CASE_TEXTS)
        == encode_to_lists(encoder, EDGE_CASE_TEXTS)
        == list(map(make_reference_encoder(tokenizer_json), EDGE_CASE_TEXTS))
    )


def test_cache_size_stays_bounded_as_distinct_words_grow(monkeypatch, ids_of):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    monkeypatch.setattr(tokens, "_CACHE_BATCHES", 5)
    encoder = Encoder(read_tokenizer())
    for text in (
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 5000, 50)
    ):
        assert (
            encode_to_lists(encoder, [text]) == [ids_of(text)]
            and encoder._known.nbytes < 25_000
        )


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    fill_levels = {}

    def sum_of_squares(levels):
        return (np.bincount(list(levels.values()), minlength=21)[1:20] ** 2).sum()

    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            fill_levels | {key: level + length}
            for key, level in [*fill_levels.items(), ("new", 0)]
            if level + length <= 20
        ]
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length
        assert sum_of_squares(fill_levels) == min(map(sum_of_squares, candidates))


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, "word " * 3000, "a" + " a" * 62]
    pieces_df = pack_documents(
        with_extra_columns(make_documents(spark, texts), "ids", "length"), capacity=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=7).collect()
    }
    restored = [[] for _ in texts]
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        assert (
            piece.start == len(restored[piece.doc_id])
            and piece.offset in sequences[piece.sequence_id].offsets
        )
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == [[*ids_of(text), 1] for text in texts]
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.length :].tolist()
        assert padding == (
            [] if row.length.bit_count() == 1 else [7] * (64 - row.length)
        )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = pack_documents(
        make_documents(spark, ["a", "a", None], [5, 5, None]).coalesce(1)
    ).collect()
    assert [(piece.doc_id, piece.length, piece.offset) for piece in pieces] == [
        (5, 2, 0),
        (5, 2, 2),
        (None, 1, 4),
    ]
    assert assemble_sequences(pack_documents(make_documents(spark, []))).isEmpty()


def test_packs_corpus_contiguously_with_little_padding_and_no_shuffle(
    spark, medium, ids_of
):
    pieces_df = jobs.packed_pieces(spark, medium)
    pieces = to_pandas(pieces_df).sort_values(["sequence_id", "offset"])
    docs = read_pandas(medium, "documents")
    token_ids_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4")
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    for piece in pieces.itertuples():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == pieces["offset"] + pieces["length"]
    ).all() and end_offsets.max() <= 2048
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == pieces["length"].sum()
        > 0.95 * 2048 * pieces["sequence_id"].nunique()
    )
    assert "Exchange" not in get_executed_plan(pieces_df)
