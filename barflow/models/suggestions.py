"""Watchlist suggestions using collaborative filtering.

User and symbol latent factors are learned with implicit-feedback alternating least squares (ALS), which uses every
entry at linear cost and never generates symbol pairs. A user's score for a symbol is the dot product of their vectors.

The dot product is bounded by the product of the vectors' norms. Symbols are therefore scored in descending norm order,
and blocks that cannot improve a user's current top scores are pruned. The result is the same as scoring every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barflow.functions.dates import floor_div
from barflow.functions.vectors import to_matrix
from barflow.operators.skew import lookup_join, with_group_row_number
from barflow.operators.watchlists import (
    ADD,
    clean_edits,
    explode_watchlists,
    count_watchers,
)
from barflow.session import Setting, materialize, materialize_result

# Scoring block size: the number of users, and of symbols, in each matrix multiplication.
SCORED_ROWS = Setting("spark.barflow.scoredRows", 2048)
# Target number of watchlist entries per ALS block. A block's task holds at most one vector per entry.
BLOCK_ENTRIES = 2_000_000

# Number of scoring blocks of users, and of symbols, per tile. A task receives one tile at a time.
_TILE_BLOCKS = 16
# Safety margin on a score's upper bound, well above its floating-point rounding error.
_BOUND_MARGIN = 1 + 1e-9

# Score boost for a symbol watched by every user. It stabilizes scores for users with short watchlists.
_POPULARITY_WEIGHT = 0.5


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("uid").orderBy(F.desc("score"), "symbol")
    )
    return candidates.select("uid", rank.alias("place"), "symbol", "score").filter(
        F.col("place") <= count
    )


def _popular_candidates(watchlists: DataFrame, count: int) -> DataFrame:
    """Return enough of the most watched symbols per user to leave ``count`` after excluding their watchlist."""
    counts = count_watchers(watchlists).withColumns(
        {"chart": F.lit("all"), "fewer_watchers": -F.col("watchers")}
    )
    ranking = with_group_row_number(
        counts, ["chart"], ["fewer_watchers", "symbol"]
    ).select("position", "symbol")
    watchlist_size = F.size(F.array_distinct(F.array_compact("symbols"))).cast("long")
    positions = F.sequence(F.lit(1), watchlist_size + count)
    user_positions = watchlists.filter(watchlist_size > 0).select(
        "uid", F.explode(positions).alias("position")
    )
    return lookup_join(user_positions, ranking, ["position"]).select(
        "uid", "symbol", (1 / F.col("position")).alias("score")
    )


def popular_suggestions(watchlists: DataFrame, count: int = 5) -> DataFrame:
    """Return the popularity baseline: for each user, the most watched symbols that are not on their watchlist."""
    unwatched = _popular_candidates(watchlists, count).join(
        explode_watchlists(watchlists), ["uid", "symbol"], "left_anti"
    )
    return _select_top_candidates(unwatched, count)


def _with_ids(df: DataFrame, key: str) -> DataFrame:
    """Add a sequential integer ``id`` ordered by ``key``, which must be unique."""
    numbered = with_group_row_number(df.withColumn("_all", F.lit(0)), ["_all"], [key])
    return materialize(
        numbered.select(F.col("position").cast("int").alias("id"), *df.columns)
    )


def _choose_num_blocks(num_entries: int) -> int:
    """Use as few ALS blocks as task size allows, since each iteration shuffles a vector to every block that uses it."""
    return max(8, math.ceil(num_entries / BLOCK_ENTRIES))


def _score_tile(
    users: pa.Table, symbols: pa.Table, count: int, block_rows: int
) -> pa.Table:
    """Return each user's top ``count`` unwatched symbols in a tile, pruning blocks below their threshold (``bar``)."""
    top_scores = np.full((len(users), count), -np.inf)
    top_idx = np.zeros((len(users), count), int)
    if len(users) and len(symbols):
        symbols = symbols.sort_by([("block", "ascending"), ("symbol", "ascending")])
        user_factors = to_matrix(users["features"])
        symbol_factors = to_matrix(symbols["features"])
        watchlists = users["symbols"].combine_chunks()
        norms = users["length"].to_numpy()
        thresholds = users["bar"].to_numpy()
        block_starts = np.unique(symbols["block"].to_numpy(), return_index=True)[1]
        for start, end in zip(block_starts, [*block_starts[1:], len(symbols)]):
            upper_bounds = (
                norms * pc.max(symbols["length"][start:end]).as_py()
                + symbol_factors[start:end, -1].max()
            )
            eligible_idx = np.flatnonzero(
                upper_bounds * _BOUND_MARGIN
                >= np.maximum(thresholds, top_scores[:, -1])
            )
            for offset in range(0, len(eligible_idx), block_rows):
                batch_idx = eligible_idx[offset : offset + block_rows]
                scores = user_factors[batch_idx] @ symbol_factors[start:end].T
                batch_lists = watchlists.take(batch_idx)
                watched_idx = pc.index_in(
                    batch_lists.flatten(), symbols["symbol"][start:end]
                )
                scores[
                    batch_lists.value_parent_indices().filter(watched_idx.is_valid()),
                    watched_idx.drop_null(),
                ] = -np.inf
                block_top_idx = np.argpartition(
                    scores, -min(count, end - start), axis=1
                )[:, -count:]
                merged_scores = np.hstack(
                    [
                        top_scores[batch_idx],
                        np.take_along_axis(scores, block_top_idx, axis=1),
                    ]
                )
                order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :count]
                top_scores[batch_idx] = np.take_along_axis(merged_scores, order, axis=1)
                top_idx[batch_idx] = np.take_along_axis(
                    np.hstack([top_idx[batch_idx], block_top_idx + start]),
                    order,
                    axis=1,
                )
    user_idx, rank_idx = np.nonzero(top_scores > -np.inf)
    key_columns = {
        "uid": users["uid"].take(user_idx),
        "symbol": symbols["symbol"].take(top_idx[user_idx, rank_idx]),
    }
    return pa.table({**key_columns, "score": top_scores[user_idx, rank_idx]})


def _score_bands(user_bands: DataFrame, symbols: DataFrame, count: int) -> DataFrame:
    """Return the top symbols for each (user, ``band``) pair. A band's symbols are replicated once per tile of users."""
    spark = user_bands.sparkSession
    block_rows = SCORED_ROWS.get(spark)
    num_blocks = F.ceil(F.count("*") / block_rows)
    parallelism = F.lit(spark.sparkContext.defaultParallelism)
    num_tiles = F.greatest(
        F.ceil(num_blocks / _TILE_BLOCKS), F.least(num_blocks, parallelism)
    )
    bands = F.broadcast(
        materialize(user_bands.groupBy("band").agg(num_tiles.alias("tiles")))
    )
    user_tiles = user_bands.join(bands, "band").withColumn(
        "tile", F.pmod(F.hash("uid"), "tiles")
    )
    symbol_tiles = symbols.join(bands, "band").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    def score(tile_users: pa.Table, tile_symbols: pa.Table) -> pa.Table:
        return _score_tile(tile_users, tile_symbols, count, block_rows)

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        return df.select(
            F.concat_ws(":", "band", "tile").alias("key"),
            "features",
            "length",
            *columns,
        ).groupBy("key")

    cogrouped = group_by_tile(user_tiles, "uid", "symbols", "bar").cogroup(
        group_by_tile(symbol_tiles, "symbol", "block")
    )
    return cogrouped.applyInArrow(score, "uid string, symbol string, score double")


def _latent_factor_norm() -> Column:
    """Return the L2 norm of ``features`` without the last element, which is 1 for users and popularity for symbols."""
    latent_factors = F.slice("features", 1, F.size("features") - 1)
    return F.sqrt(F.aggregate(latent_factors, F.lit(0.0), lambda acc, x: acc + x * x))


def _compute_top_scores(users: DataFrame, symbols: DataFrame, count: int) -> DataFrame:
    """Return a superset of each user's top ``count`` unwatched symbols, scored from user and symbol ``features``.

    Every user is first scored against the band of symbols with the largest norms. Their lowest top score there becomes
    a threshold (``bar``), and they are scored against another band only if its upper bound reaches that threshold.
    """
    block_rows = SCORED_ROWS.get(users.sparkSession)
    no_threshold = F.lit(-math.inf)
    users = materialize(users.withColumn("length", _latent_factor_norm()))
    with_norms = symbols.withColumns(
        {"length": _latent_factor_norm(), "popularity": F.element_at("features", -1)}
    )
    symbols = (
        with_group_row_number(
            with_norms.withColumn("shortness", -F.hypot("length", "popularity")),
            [],
            ["shortness", "symbol"],
        )
        .withColumn("block", floor_div(F.col("position") - 1, block_rows))
        .withColumn("band", floor_div(F.col("block"), _TILE_BLOCKS))
    )
    first_band_scores = materialize(
        _score_bands(
            users.withColumns({"band": F.lit(0), "bar": no_threshold}), symbols, count
        )
    )

    remaining_symbols = symbols.filter("band > 0")
    if remaining_symbols.isEmpty():
        return first_band_scores
    band_stats = remaining_symbols.groupBy("band").agg(
        F.max("length").alias("longest"), F.max("popularity").alias("most_popular")
    )
    thresholds = first_band_scores.groupBy("uid").agg(
        F.when(F.count("*") == count, F.min("score")).alias("bar")
    )
    upper_bound = (
        F.col("length") * F.col("longest") + F.col("most_popular")
    ) * _BOUND_MARGIN
    user_bands = (
        users.join(thresholds, "uid", "left")
        .withColumn("bar", F.coalesce("bar", no_threshold))
        .join(F.broadcast(materialize(band_stats)), upper_bound >= F.col("bar"))
    )
    return first_band_scores.union(_score_bands(user_bands, remaining_symbols, count))


def watchlist_suggestions(
    watchlists: DataFrame, count: int = 5, rank: int = 48, seed: int = 1
) -> DataFrame:
    """Return the ``count`` highest-scoring unwatched symbols for each user with a non-empty watchlist."""
    spark = watchlists.sparkSession

    def suggest() -> DataFrame:
        users = _with_ids(
            watchlists.filter(F.size(F.array_compact("symbols")) > 0).select(
                "uid", "symbols"
            ),
            "uid",
        )
        symbols = _with_ids(count_watchers(watchlists), "symbol")
        num_users = users.count()
        if not num_users:
            return popular_suggestions(watchlists, count)
        entries = users.select(
            F.col("id").alias("user"),
            F.explode(F.array_distinct("symbols")).alias("symbol"),
        )
        interactions = lookup_join(entries, symbols, ["symbol"])
        ratings = materialize(
            interactions.selectExpr("user", "id AS item", "1.0F AS rating")
        )
        als = ALS(
            rank=rank, maxIter=6, implicitPrefs=True, alpha=10, regParam=4, seed=seed
        )
        model = als.setNumBlocks(_choose_num_blocks(ratings.count())).fit(ratings)

        features = F.col("features").cast("array<double>")
        popularity = _POPULARITY_WEIGHT * F.col("watchers") / num_users
        users = users.join(model.userFactors, "id").withColumn(
            "features", F.array_append(features, 1.0)
        )
        symbols = symbols.join(model.itemFactors, "id").withColumn(
            "features", F.array_append(features, popularity)
        )
        return _select_top_candidates(
            _compute_top_scores(users, materialize(symbols), count), count
        )

    return materialize_result(spark, suggest)


def hit_rates(
    suggestions: DataFrame, watchlists: DataFrame, raw_edits: DataFrame, count: int = 5
) -> DataFrame:
    """Compute the share of users who later added a suggested symbol, for the model and the popularity baseline.

    A user is evaluated only if they received suggestions and added a symbol that was on another user's watchlist
    but not on their own.
    """
    adds = (
        clean_edits(raw_edits)
        .filter(F.col("edit_type") == ADD)
        .select("uid", "symbol")
        .distinct()
    )
    new_adds = adds.join(explode_watchlists(watchlists), ["uid", "symbol"], "left_anti")
    ground_truth = lookup_join(
        new_adds, count_watchers(watchlists), ["symbol"], "left_semi"
    )

    all_suggestions = suggestions.withColumn("method", F.lit("model")).unionByName(
        popular_suggestions(watchlists, count).withColumn(
            "method", F.lit("most_watched")
        )
    )
    return (
        all_suggestions.join(ground_truth.select("uid").distinct(), "uid", "left_semi")
        .join(ground_truth.withColumn("is_hit", F.lit(True)), ["uid", "symbol"], "left")
        .groupBy("method", "uid")
        .agg(F.bool_or("is_hit").alias("is_hit"))
        .groupBy("method")
        .agg(F.count("*").alias("rated_users"), F.count("is_hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("rated_users"))
    )
