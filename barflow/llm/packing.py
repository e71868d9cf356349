"""Pack documents into training sequences, placing similar documents next to each other.

Each document's set of token ids is hashed and projected to a few dimensions, and the resulting point is mapped to a
position on a Hilbert curve. Documents are concatenated in that order and split into sequences, so only the last
sequence needs padding. The range sort shuffles only keys and lengths, and each text is tokenized once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.frames import null_to_empty, settle
from barflow.llm.hilbert import hilbert_keys
from barflow.llm.tasks import map_rows, mix64, slice_batches, sorted_distinct
from barflow.llm.tokens import Encoder
from barflow.operators.skew import sort_by_range
from barflow.session import materialize

SEQUENCE_TOKENS = 2048
# Storage type of the token ids in pieces and sequences. Read them with ``np.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text encoded per batch. Each distinct word is looked up once per batch.
_TEXT_BATCH_BYTES = 8 << 20
_KEY_BITS = 60
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_projection_matrix(vocab_size: int, dimensions: int) -> np.ndarray:
    """Build one hash-derived vector per token id, with coordinates of mean 0 and variance 1."""
    hashes = mix64(np.arange(1, vocab_size * dimensions + 1, dtype=np.uint64))
    return ((hashes / 2.0**64 - 0.5) * 12**0.5).reshape(vocab_size, dimensions)


def _compute_hilbert_keys(
    documents: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    """Project each document's unit vector of distinct token ids and return the Hilbert keys of the results."""
    token_sets = map(sorted_distinct, documents)
    points = np.array(
        [
            projection.take(ids, axis=0).sum(axis=0) / len(ids) ** 0.5
            for ids in token_sets
        ]
    )
    bits = _KEY_BITS // projection.shape[1]
    # Coordinates are approximately standard normal, so this logistic function spreads them evenly over the grid.
    uniform_points = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys((uniform_points * (2**bits - 1)).astype(np.int64), bits)


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the number of tokens that precede each ``row`` in Hilbert curve order."""
    sort_columns = ["curve_key", "doc_id", "doc_tokens", "row"]
    partitioned = materialize(
        sort_by_range(tokenized.select(*sort_columns), sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
    )
    # Collects only one row per range partition.
    totals = dict(partitioned.groupBy("range").agg(F.sum("doc_tokens")).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("range")
    ]
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_columns)
    )
    return partitioned.select(
        "row",
        (partition_offset + running_total - F.col("doc_tokens")).alias("stream_start"),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill fixed-length sequences.

    Each piece has its ``doc_id``, its ``start`` in the document, its ``length``, its ``ids`` (see ``TOKEN_ID_DTYPE``),
    the document's ``doc_tokens``, and its ``sequence_id`` and ``offset``. Sequences are numbered from 0, and all but
    the last have ``sequence_tokens`` tokens. A null or blank text yields only ``end_id``. Every row is packed, even
    with a null or duplicate id; ties on the curve are broken by id. The tokenizer file is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, id_dtype)
        projection = _build_projection_matrix(vocab_size, dimensions)
        for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
            encoded = [
                np.append(ids, id_dtype.type(end_id))
                for ids in encoder.encode(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": [ids.tobytes() for ids in encoded],
                    "doc_tokens": [len(ids) for ids in encoded],
                    "curve_key": _compute_hilbert_keys(encoded, projection),
                }
            )

    def split_into_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, id_bytes, stream_start in rows:
            ids = np.frombuffer(id_bytes, id_dtype).astype(TOKEN_ID_DTYPE)
            start = 0
            while start < len(ids):
                sequence_id, offset = divmod(stream_start + start, sequence_tokens)
                piece = ids[start : start + sequence_tokens - offset]
                yield doc_id, start, len(piece), piece.tobytes(), len(
                    ids
                ), sequence_id, offset
                start += len(piece)

    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    with_ids = texts.mapInArrow(
        tokenize, "doc_id bigint, ids binary, doc_tokens bigint, curve_key bigint"
    )
    tokenized = settle(
        spark, lambda: with_ids.withColumn("row", F.monotonically_increasing_id())
    )
    with_offsets = tokenized.join(
        settle(spark, lambda: _compute_token_offsets(tokenized)), "row"
    )
    return map_rows(
        with_offsets.select("doc_id", "ids", "stream_start"),
        split_into_pieces,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    padding = F.lit(np.full(sequence_tokens, pad_id, TOKEN_ID_DTYPE).tobytes())
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.substring(
                F.concat(ids, padding), 1, sequence_tokens * TOKEN_ID_DTYPE.itemsize
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
