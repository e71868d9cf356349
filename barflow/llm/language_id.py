"""Word-based language identification with backoff to character n-grams.

A known word is scored by its log relative frequency in each language. An out-of-vocabulary word gets the mean score of
its longest known n-grams, backing off as far as single letters. The language with the highest total is predicted. This
follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language identification".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import null_to_empty, settle, unpack_row, pack_row
from barflow.llm.tasks import slice_batches
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.session import materialize

UNDETERMINED = "und"

# A feature's ``order`` is its n-gram length in characters, or this sentinel for a whole word.
_WHOLE_WORD_ORDER = 0
# Bytes of text tokenized per batch. Each distinct word in a batch is processed once.
_TEXT_BATCH_BYTES = 8 << 20
_COUNTS_SCHEMA = "lang string, feature string, count bigint"
_TEXT_SCORES_SCHEMA = "key binary, words double, totals array<double>, rare array<string>, times array<bigint>"
# Scores are rounded to multiples of this step so that their sums are exact regardless of summation order.
_QUANTIZATION_STEP = 2.0**-24


def _valid_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def _split_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on whitespace, returning each chunk's text index and the dictionary-encoded chunks."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    return split.value_parent_indices().to_numpy(), split.flatten().dictionary_encode()


def _words(chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split chunks into lowercase words (letters and combining marks), returning chunk indices and words."""
    split = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\p{L}\p{M}]+")
    has_letter = pc.match_substring_regex(split.flatten(), r"\p{L}")
    return split.value_parent_indices().filter(
        has_letter
    ).to_numpy(), split.flatten().filter(has_letter)


def _extract_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and character n-grams. Words are padded with spaces, except for unigrams."""
    padded = pc.binary_join_element_wise(" ", words, " ", "") if order > 1 else words
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    word_indices = np.arange(len(words)).repeat(lengths)
    starts = np.flatnonzero(
        np.arange(len(word_indices)) + order <= np.cumsum(lengths)[word_indices]
    )
    windows = np.column_stack([code_points[starts + offset] for offset in range(order)])
    return word_indices[starts], pa.array(windows.view(f"<U{order}").ravel())


def _sum_scores_by_group(
    group_ids: np.ndarray,
    scores: np.ndarray,
    indices: np.ndarray | slice,
    num_groups: int,
) -> np.ndarray:
    """For each language, sum the ``scores`` selected by ``indices`` within each group."""
    return np.array(
        [
            np.bincount(group_ids, lang_scores[indices], num_groups)
            for lang_scores in scores
        ]
    )


def _group_into_lists(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, num_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def _aggregate_counts(
    langs: pa.Array, features: pa.Array, counts: pa.Array
) -> list[pa.RecordBatch]:
    table = pa.table({"lang": langs, "feature": features, "count": counts})
    aggregated = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return aggregated.rename_columns(table.column_names).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts by language."""
    for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
        for lang in batch["lang"].unique():
            _, chunks = _split_on_whitespace(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            chunk_indices, words = _words(chunks.dictionary)
            yield from _aggregate_counts(
                pa.repeat(lang, len(words)),
                words,
                np.bincount(chunks.indices.to_numpy())[chunk_indices],
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose ``features`` table holds the ``gains`` of every observed ``feature`` and ``order``.

    ``gains`` maps the index in ``languages`` of each language that has the feature to its log frequency there, relative
    to that of an unseen feature. ``entries`` is a local copy of the most frequent words, which avoids a join for them.
    """

    languages: list[str]
    features: DataFrame
    entries: pa.Table


def _quantize(score: Column) -> Column:
    return F.rint(score / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def train_language_model(
    documents: DataFrame, longest_ngram: int = 5, max_entries: int = 300_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of ``text`` by ``lang``, ignoring rows where either is null.

    No features are pruned. They are stored in a table that lives as long as the caller's staging directory, if any.
    The ``max_entries`` most frequent words are also broadcast, which affects performance but never results.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(1, longest_ngram + 1):
                word_indices, batch_ngrams = _extract_ngrams(batch["feature"], order)
                yield from _aggregate_counts(
                    batch["lang"].take(word_indices),
                    batch_ngrams,
                    batch["count"].take(word_indices),
                )

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return materialize(
            partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )

    languages = []

    def build_features() -> DataFrame:
        labelled = documents.filter(F.isnotnull("lang")).select(
            F.col("lang").cast("string"), _valid_text()
        )
        words = merge_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA))
        ngrams = merge_counts(words.mapInArrow(count_ngrams, _COUNTS_SCHEMA))
        counts = words.withColumn("order", F.lit(_WHOLE_WORD_ORDER)).union(
            ngrams.withColumn("order", F.length("feature"))
        )
        count_aggs = (
            F.sum("count").alias("total"),
            F.min("count").alias("least"),
            F.max("count").alias("most"),
        )
        totals = broadcast_if_small(counts.groupBy("lang", "order").agg(*count_aggs))
        frequency_aggs = F.expr("min(least / total) AS rarest"), F.expr(
            "max(most / total) AS commonest"
        )
        lang_stats = (
            totals.groupBy("lang")
            .agg(*frequency_aggs)
            .orderBy(F.desc("commonest"), "lang")
            .collect()
        )
        languages.extend(row["lang"] for row in lang_stats)

        # Smoothing: a feature unseen in a language gets one tenth of the frequency of the rarest feature.
        unseen_frequency = min((row["rarest"] for row in lang_stats), default=1) / 10
        gain = _quantize(F.log(F.col("count") / F.col("total") / unseen_frequency))
        lang_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        ).cast("int")
        gains = F.map_from_entries(F.collect_list(F.struct(lang_index, gain))).alias(
            "gains"
        )
        return (
            counts.join(totals, ["lang", "order"])
            .groupBy("order", "feature")
            .agg(gains)
        )

    features = settle(documents.sparkSession, build_features)
    by_frequency = _filter_by_order(features, [_WHOLE_WORD_ORDER]).orderBy(
        F.array_max(F.map_values("gains")).desc(), "feature"
    )
    top_words = by_frequency.limit(max_entries).select(
        "feature", F.map_entries("gains").alias("gains")
    )
    return LanguageModel(languages, features, top_words.toArrow())


def _filter_by_order(features: DataFrame, orders: Sequence[int]) -> DataFrame:
    return features.filter(F.col("order").isin(*orders))


def _gain_columns(model: LanguageModel) -> list[Column]:
    """Return one column per language with its value in the ``gains`` map, defaulting to 0."""
    return [
        F.coalesce(F.try_element_at("gains", F.lit(index)), F.lit(0.0))
        for index in range(len(model.languages))
    ]


class _FrequentWordScorer:
    """Scores texts within a task using a dense lookup table of the model's frequent words."""

    def __init__(self, entries: pa.Table, num_languages: int) -> None:
        self.frequent = entries["feature"].combine_chunks()
        gain_lists = entries["gains"].combine_chunks()
        lang_indices, gains = gain_lists.flatten().flatten()
        # The last column is an all-zero placeholder for words that are not in the table.
        self.gains = np.zeros((num_languages, len(entries) + 1))
        self.gains[
            lang_indices.to_numpy(), gain_lists.value_parent_indices().to_numpy()
        ] = gains.to_numpy()

    def read(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's word count, per-language score totals for frequent words, and rare words with counts."""
        text_indices, chunks = _split_on_whitespace(texts)
        chunk_indices, words = _words(chunks.dictionary)
        chunk_ids = chunks.indices.to_numpy()
        num_chunks = len(chunks.dictionary)
        rare_id = len(self.frequent)
        word_ids = pc.index_in(words, self.frequent).fill_null(rare_id).to_numpy()
        chunk_sums = _sum_scores_by_group(
            chunk_indices,
            np.vstack([np.ones(len(words)), self.gains[:, word_ids]]),
            slice(None),
            num_chunks,
        )
        text_sums = _sum_scores_by_group(
            text_indices, chunk_sums, chunk_ids, len(texts)
        ).astype(float)

        rare_words = words.filter(word_ids == rare_id).dictionary_encode()
        rare_by_chunk = _group_into_lists(
            chunk_indices[word_ids == rare_id], rare_words.indices, num_chunks
        ).take(chunk_ids)
        pairs = (
            text_indices[rare_by_chunk.value_parent_indices().to_numpy()].astype(
                np.int64
            )
            << 32
            | rare_by_chunk.flatten().to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return {
            "words": pa.array(text_sums[0]),
            "totals": _group_into_lists(
                np.arange(len(texts)).repeat(len(self.gains)),
                text_sums[1:].T.ravel(),
                len(texts),
            ),
            "rare": _group_into_lists(
                pairs >> 32, rare_words.dictionary.take(pairs & 0xFFFFFFFF), len(texts)
            ),
            "times": _group_into_lists(pairs >> 32, counts, len(texts)),
        }


def _compute_backoff_gains(oov_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean ``gains`` of the longest known n-grams of each word in ``feature``, omitting words with none."""
    oov_words = materialize(
        oov_words.withColumn("word", F.monotonically_increasing_id())
    )
    mean_gain_args = [
        arg
        for n, gain in enumerate(_gain_columns(model))
        for arg in (F.lit(n), _quantize(F.avg(gain)))
    ]

    def score_by_ngrams(words: DataFrame, orders: Sequence[int]) -> DataFrame:
        def explode_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                for order in orders:
                    word_indices, batch_ngrams = _extract_ngrams(
                        batch["feature"], order
                    )
                    yield from pa.table(
                        {
                            "word": batch["word"].take(word_indices),
                            "feature": batch_ngrams,
                        }
                    ).to_batches()

        ngrams = words.mapInArrow(explode_ngrams, "word bigint, feature string")
        return (
            lookup_join(ngrams, _filter_by_order(model.features, orders), ["feature"])
            .groupBy("word", "order")
            .agg(F.create_map(*mean_gain_args).alias("gains"))
            .groupBy("word")
            .agg(F.max_by("gains", "order").alias("gains"))
        )

    # Most words match a highest-order n-gram, so lower orders are generated only for the unmatched words.
    max_order = model.features.agg(F.max("order")).first()[0] or 1
    scored = materialize(score_by_ngrams(oov_words, [max_order]))
    if max_order > 1:
        scored = scored.union(
            score_by_ngrams(oov_words.join(scored, "word", "anti"), range(1, max_order))
        )
    return oov_words.join(scored, "word").select("feature", "gains")


def _text_key() -> Column:
    return F.unhex(F.md5(null_to_empty("text"))).alias("key")


def _predict_by_key(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``key``, predicted ``lang`` and confidence ``score`` of each distinct text that contains a word."""
    spark = documents.sparkSession
    num_languages = len(model.languages)
    broadcast_entries = spark.sparkContext.broadcast(model.entries)

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scorer = _FrequentWordScorer(broadcast_entries.value, num_languages)
        for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
            yield pa.record_batch({"key": batch["key"], **scorer.read(batch["text"])})

    texts = documents.select(_text_key(), _valid_text()).mapInArrow(
        score_frequent_words, _TEXT_SCORES_SCHEMA
    )
    texts = materialize(
        texts.filter("words > 0").withColumn("number", F.monotonically_increasing_id())
    )
    rare_words = texts.select(
        "number", F.inline(F.arrays_zip("rare", "times"))
    ).withColumnRenamed("rare", "feature")

    def build_rare_gains() -> DataFrame:
        vocabulary = _filter_by_order(model.features, [_WHOLE_WORD_ORDER]).drop("order")
        words = materialize(
            rare_words.select("feature").distinct().join(vocabulary, "feature", "left")
        )
        return words.filter(F.isnotnull("gains")).union(
            _compute_backoff_gains(words.filter(F.isnull("gains")).drop("gains"), model)
        )

    sums = F.array(
        *(F.sum(gain * F.col("times")) for gain in _gain_columns(model))
    ).alias("sums")
    rare_scores = (
        lookup_join(rare_words, settle(spark, build_rare_gains), ["feature"])
        .groupBy("number")
        .agg(sums)
    )
    totals = F.coalesce(
        F.zip_with("totals", "sums", lambda frequent, rare: frequent + rare), "totals"
    )
    scored = (
        texts.join(rare_scores, "number", "left")
        .withColumn("totals", totals)
        .withColumn("top", F.array_max("totals"))
    )

    # Words are not statistically independent, so the softmax temperature is the square root of the word count.
    normalizer = F.aggregate(
        "totals",
        F.lit(0.0),
        lambda acc, total: acc + F.exp((total - F.col("top")) / F.sqrt("words")),
    )
    best_lang = F.element_at(
        F.lit(model.languages), F.array_position("totals", F.col("top")).cast("int")
    )
    return scored.select(
        "key", best_lang.alias("lang"), (1 / normalizer).alias("score")
    ).dropDuplicates(["key"])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and a confidence ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty. Ties,
    such as for a script that no language uses, resolve to the language with the model's most frequent feature.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    predictions = broadcast_if_small(
        settle(documents.sparkSession, lambda: _predict_by_key(documents, model))
    )
    joined = lookup_join(
        documents.select(_text_key(), pack_row()), predictions, ["key"], "left"
    )
    return unpack_row(
        joined,
        lang_pred=F.coalesce("lang", F.lit(UNDETERMINED)),
        score=F.coalesce("score", F.lit(0.0)),
    )
