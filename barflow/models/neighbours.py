"""Approximate nearest neighbour search over return series, by cosine similarity.

The search avoids an all-pairs comparison. Each round assigns every symbol to a few cells (hash buckets), splits the
cells into blocks of bounded size, finds the top matches within each block, and merges them into each symbol's running
top k. Rounds alternate between bucketing by random projection and grouping neighbours of neighbours.

There is no iteration limit. The number of cells grows with the input and the number of probes per symbol grows over
the rounds, until results for a sample of symbols are close to those of an exact search. Reported similarities are exact.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.vectors import (
    to_matrix,
    top_k_per_row,
    collect_by_date,
    align_to_calendar,
)
from barflow.operators.returns import MIN_OBSERVATIONS
from barflow.operators.skew import with_group_row_number
from barflow.session import materialize, materialize_result

logger = logging.getLogger(__name__)

_INITIAL_PROBES = 4
# Number of symbols sampled for the exact search that is used to estimate the similarity loss.
_SAMPLE_SIZE = 400
# Maximum random directions per projection set. A cell ID combines the nearest direction from each independent set,
# using as many sets as needed to stay within this limit.
_DIRECTIONS = 4096
# ID of a catch-all cell containing every symbol, so that symbols in very small cells still get enough neighbours.
_EVERYONE = -1
_MATCHES_SCHEMA = "symbol string, neighbour string, similarity double"


def _build_unit_vectors(returns: DataFrame, min_observations: int) -> DataFrame:
    """Build an L2-normalized ``vector`` of returns for each eligible symbol, with one element per distinct date."""
    daily_return = F.col("daily_return")
    series = materialize(
        returns.groupBy("symbol")
        .agg(
            collect_by_date(daily_return).alias("returns"),
            F.sqrt(F.sum(daily_return * daily_return)).alias("norm"),
        )
        .filter(
            (F.size("returns") >= min_observations)
            & (F.col("norm") > 0)
            & (F.col("norm") < math.inf)
        )
    )
    vector = F.transform(
        align_to_calendar(series, "returns"),
        lambda value: F.coalesce(value / F.col("norm"), F.lit(0.0)),
    )
    return materialize(series.select("symbol", vector.alias("vector")))


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return the ``k`` most similar ``candidates`` for each symbol in ``queries``, excluding self-matches."""
    similarity = to_matrix(queries["vector"]) @ to_matrix(candidates["vector"]).T
    _, *self_indices = np.intersect1d(
        queries["symbol"], candidates["symbol"], assume_unique=True, return_indices=True
    )
    similarity[*self_indices] = -np.inf
    query_idx, candidate_idx = top_k_per_row(similarity, k)
    key_columns = {
        "symbol": queries["symbol"].take(query_idx),
        "neighbour": candidates["symbol"].take(candidate_idx),
    }
    return pa.table({**key_columns, "similarity": similarity[query_idx, candidate_idx]})


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbour")
    )
    return (
        matches.groupBy("symbol", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .select("symbol", rank.alias("place"), "neighbour", "similarity")
        .filter(F.col("place") <= k)
    )


def _exact_search(sample: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbours(sample, pa.table(batch), k).to_batches()

    return _select_top_matches(vectors.mapInArrow(search_batches, _MATCHES_SCHEMA), k)


def _estimate_similarity_loss(exact_matches: DataFrame, found: DataFrame) -> float:
    """Return the sampled symbols' mean similarity loss relative to the exact search, plus two standard errors."""
    joined = exact_matches.select(
        "symbol", "place", F.col("similarity").alias("possible")
    ).join(found, ["symbol", "place"])
    losses = joined.groupBy("symbol").agg(
        F.avg(F.col("possible") - F.col("similarity")).alias("loss")
    )
    return (
        losses.agg(
            F.avg("loss") + 2 * F.sqrt(F.try_divide(F.var_pop("loss"), F.count("*")))
        ).first()[0]
        or 0.0
    )


def _nearest_cells(
    centroid: np.ndarray, num_cells: int, num_probes: int, seed: tuple[int, int]
) -> Column:
    """Return each vector's top ``num_probes`` cell IDs, best first, by random projection after centring on ``centroid``."""
    num_sets = max(1, math.ceil(math.log(num_cells, _DIRECTIONS)))
    set_size = math.ceil(num_cells ** (1 / num_sets))

    @F.arrow_udf("array<bigint>")
    def nearest_cells(batch: pa.Array) -> pa.Array:
        points = (to_matrix(batch) - centroid).astype(np.float32)
        rng = np.random.default_rng(seed)
        scores = np.zeros((len(points), 1))
        cell_ids = np.zeros((len(points), 1), np.int64)
        for _ in range(num_sets):
            projections = points @ rng.standard_normal(
                (len(centroid), set_size), np.float32
            )
            rows, columns = (
                indices.reshape(len(points), 1, -1)
                for indices in top_k_per_row(projections, num_probes)
            )
            scores = (scores[:, :, None] + projections[rows, columns]).reshape(
                len(points), -1
            )
            cell_ids = (cell_ids[:, :, None] * set_size + columns).reshape(
                len(points), -1
            )
            top_idx = np.argsort(-scores, axis=1)[:, :num_probes]
            scores = np.take_along_axis(scores, top_idx, 1)
            cell_ids = np.take_along_axis(cell_ids, top_idx, 1)
        return pa.array(list(cell_ids), pa.list_(pa.int64()))

    return nearest_cells("vector")


def _with_neighbour_cells(
    vectors: DataFrame, found: DataFrame, num_cells: int, seed: int
) -> DataFrame:
    """Add ``cells``: the hash buckets of each symbol and of its current neighbours."""
    adjacency = found.groupBy("symbol").agg(
        F.array_prepend(F.collect_list("neighbour"), F.col("symbol")).alias("known")
    )
    cell_ids = F.transform(
        "known",
        lambda symbol: F.pmod(F.xxhash64(symbol, F.lit(seed)), F.lit(num_cells)),
    )
    distinct_cell_ids = F.sort_array(F.array_distinct(cell_ids))
    return vectors.join(adjacency, "symbol").select(
        *vectors.columns, distinct_cell_ids.alias("cells")
    )


def _search_cells(
    assignments: DataFrame, k: int, block_rows: int, seed: int
) -> DataFrame:
    """Split each cell into evenly sized blocks and find the top ``k`` matches per symbol within each block.

    Rows are sorted by ``cells`` so that symbols with the same cells are colocated.
    """
    cell_size = F.col("group_size")
    block = F.floor(
        (F.col("position") - 1) * F.ceil(cell_size / block_rows) / cell_size
    )
    exploded = assignments.withColumns(
        {"cell": F.explode("cells"), "draw": F.xxhash64("symbol", F.lit(seed))}
    )
    return (
        with_group_row_number(materialize(exploded), ["cell"], ["cells", "draw"])
        .select("cell", block.alias("block"), "symbol", "vector")
        .groupBy("cell", "block")
        .applyInArrow(
            lambda table: _find_nearest_neighbours(table, table, k), _MATCHES_SCHEMA
        )
    )


def similar_symbols(
    returns: DataFrame,
    since: date,
    k: int = 5,
    min_observations: int = MIN_OBSERVATIONS,
    tolerance: float = 0.02,
    block_rows: int = 2048,
    seed: int = 1,
) -> DataFrame:
    """Find the ``k`` most similar symbols for each symbol with enough returns on or after ``since``.

    Iterates until the estimated mean similarity is within ``tolerance`` of that of the true nearest neighbours.
    """
    if block_rows < 2 * (k + 1) or tolerance <= 0:
        raise ValueError(
            "a block must hold twice a symbol and its neighbours, and the tolerance must be positive"
        )
    spark = returns.sparkSession

    def search() -> DataFrame:
        vectors = _build_unit_vectors(
            returns.filter(F.col("date") >= since), min_observations
        )
        sample = (
            vectors.orderBy(F.xxhash64("symbol", F.lit(seed)))
            .limit(_SAMPLE_SIZE)
            .toArrow()
        )
        exact_matches = materialize(_exact_search(sample, vectors, k))
        if len(sample) < 2:
            return exact_matches
        # Centre the projections, since the market component shared by all series does not distinguish neighbours.
        centroid = to_matrix(sample["vector"]).mean(axis=0)
        # Cell sizes are skewed, so target an average of half a block per cell.
        cells_per_probe = math.ceil(2 * vectors.count() / block_rows)

        def run_round(round_idx: int, found: DataFrame) -> DataFrame:
            if round_idx % 2:
                assignments = _with_neighbour_cells(
                    vectors, found, (k + 1) * cells_per_probe, round_idx
                )
            else:
                num_probes = _INITIAL_PROBES + round_idx // 2
                cells = _nearest_cells(
                    centroid,
                    num_probes * cells_per_probe,
                    num_probes,
                    (seed, round_idx),
                )
                assignments = vectors.withColumn(
                    "cells", cells if round_idx else F.array_append(cells, _EVERYONE)
                )
            return _select_top_matches(
                _search_cells(assignments, k, block_rows, round_idx).union(
                    found.drop("place")
                ),
                k,
            )

        top_matches = exact_matches.limit(0)
        for round_idx in count():
            top_matches = materialize_result(
                spark, partial(run_round, round_idx, top_matches)
            )
            loss = _estimate_similarity_loss(exact_matches, top_matches)
            logger.info(
                "neighbour search, round %d: at most %.4f below an exact search",
                round_idx + 1,
                loss,
            )
            if loss <= tolerance:
                return top_matches

    return materialize_result(spark, search)
