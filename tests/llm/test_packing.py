"""Tests for tokenization, Hilbert curve ordering and lossless sequence packing."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import packing, queries
from barflow.llm.hilbert import hilbert_keys
from barflow.llm.tokens import Encoder
from tests.helpers import NO_COALESCE_CONF, rows, settings, table, values
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    sample,
    add_conflicting_columns,
    words,
)

TEXT_FRAGMENTS = [
    "word",
    "'s",
    "<|endoftext|>",
    *"aB'.!# \n\x1c\xa0\u0301\u1100\u1161ÉΣİ東7",
]


@cache
def tokenizers(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(packing.get_tokenizer_path(name)).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, Encoder(tokenizer_json, np.dtype("u2"))


def encode_without_special_tokens(
    text: str | None, name: str = queries.TOKENIZER_FILE
) -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def pack(documents_df, **options):
    return packing.pack_documents(
        documents_df,
        packing.get_tokenizer_path(queries.TOKENIZER_FILE),
        end_id=1,
        **options
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
@hypothesis_settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(name, by_word, texts):
    _, encoder = tokenizers(name)
    assert encoder.by_word == by_word
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", *texts])[1:])] == [
        encode_without_special_tokens(t, name) for t in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_sample_token_exactly_once_without_gaps(spark, data_dir):
    token_ids = {
        doc_id: [*encode_without_special_tokens(text), 1]
        for doc_id, text in sample(data_dir, "documents", "doc_id", "text")
    }
    with settings(spark, NO_COALESCE_CONF):
        pieces = (
            queries.packed_pieces(spark, data_dir)
            .orderBy("sequence_id", "offset")
            .collect()
        )
    packed_counts, stream_offset = defaultdict(int), 0
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert (sequence_id, offset) == divmod(
            stream_offset, 2048
        ) and offset + length <= 2048
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id], stream_offset = start + length, stream_offset + length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_random_text(1, 3000)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = pack(
        add_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, records), "ids", "offset"
        ),
        sequence_tokens=64,
    )
    sequences = values(
        packing.assemble_sequences(pieces_df, pad_id=7, sequence_tokens=64),
        "ids",
        "sequence_id",
    )
    assert {len(sequence) for sequence in sequences} == {
        64 * packing.TOKEN_ID_DTYPE.itemsize
    }

    stream = np.frombuffer(b"".join(sequences), packing.TOKEN_ID_DTYPE)
    *documents, padding = np.split(stream, np.flatnonzero(stream == 1) + 1)
    assert sorted(ids[:-1].tolist() for ids in documents) == sorted(
        encode_without_special_tokens(text) for _, text in records
    )
    assert set(padding) <= {7} and len(padding) < 64


def test_similar_documents_are_adjacent_regardless_of_input_partitioning(spark):
    texts = [" ".join(words(n % 10, 200) + words(100 + n, 10)) for n in range(200)]
    pieces_df = pack(create_documents_df(spark, texts))
    topics = (
        np.array(
            values(pieces_df.filter("start = 0"), "doc_id", "sequence_id", "offset")
        )
        % 10
    )
    assert (topics[1:] == topics[:-1]).mean() > 0.6
    with settings(spark, NO_COALESCE_CONF):
        assert rows(pack(create_documents_df(spark, texts).repartition(3))) == rows(
            pieces_df
        )


def test_empty_input_returns_no_sequences(spark):
    assert packing.assemble_sequences(pack(create_documents_df(spark, []))).isEmpty()
