"""Co-occurrence of symbols in user watchlists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.components import connected_components
from barflow.operators.skew import lookup_join
from barflow.session import TILE_ENTRIES, materialize

MIN_SHARED_WATCHERS = 2
MIN_GROUP_OVERLAP = Fraction(15, 100)

_PAIR = ["symbol_a", "symbol_b"]


def _meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _count_cooccurrences(entries: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Count the watchlists containing each symbol pair, pruning pairs whose watcher counts rule out ``min_overlap``.

    Long watchlists are hashed into buckets, and each pair of buckets forms a tile of bounded size that any task
    can process. Identical tiles are counted once with a weight, and pair counts are pre-aggregated before the shuffle.
    """
    max_bucket = F.floor((F.col("length") - 1) / TILE_ENTRIES.get(entries.sparkSession))
    buckets = entries.groupBy(
        "uid",
        max_bucket.alias("last_part"),
        F.pmod(F.xxhash64("symbol"), max_bucket + 1).alias("part"),
    ).agg(F.sort_array(F.collect_list(F.struct("watchers", "symbol"))).alias("symbols"))
    # A bucket may be empty, in which case it forms no tiles with the other buckets.
    tiles = (
        buckets.withColumn("partner", F.explode(F.sequence(F.lit(0), "last_part")))
        .groupBy(
            "uid",
            F.least("part", "partner").alias("low"),
            F.greatest("part", "partner").alias("high"),
        )
        .agg(F.min("symbols").alias("these"), F.max("symbols").alias("those"))
        .filter("low = high OR these != those")
        .groupBy("these", "those")
        .count()
    )
    # Within a single bucket, pair each symbol only with those after it to avoid double counting.
    subsequent_symbols = F.slice("these", F.col("index") + 2, F.size("these"))
    candidates = F.when(F.col("is_one_part"), subsequent_symbols).otherwise(
        F.col("those")
    )

    def can_reach_min_overlap(candidate: Column) -> Column:
        watcher_counts = F.col("this.watchers"), candidate["watchers"]
        return _meets_min_ratio(
            F.least(*watcher_counts), F.greatest(*watcher_counts), min_overlap
        )

    pair_cols = "this.symbol", "that.symbol"
    return (
        tiles.withColumn("is_one_part", F.col("these") == F.col("those"))
        .select("*", F.posexplode("these").alias("index", "this"))
        .withColumn(
            "that",
            F.explode(
                F.filter(candidates, can_reach_min_overlap)
                if min_overlap
                else candidates
            ),
        )
        .groupBy(
            F.least(*pair_cols).alias("symbol_a"),
            F.greatest(*pair_cols).alias("symbol_b"),
        )
        .agg(F.sum("count").alias("together"))
    )


def cowatched_pairs(
    watchlists: DataFrame, min_overlap: Fraction = Fraction(0)
) -> DataFrame:
    """Find all symbol pairs with at least two shared watchers and a Jaccard similarity of at least ``min_overlap``.

    This avoids expanding every watchlist into all its pairs. If two symbols share two or more watchlists,
    the shortest of those cannot be the longest watchlist of either symbol. Each symbol is therefore
    excluded from its longest watchlist during candidate generation, and those watchlists are joined back
    for the candidate pairs only. Counts are exact, and a watchlist far longer than the rest generates no
    candidates of its own.
    """
    entries = watchlists.select(
        "uid",
        F.size("symbols").alias("length"),
        F.explode(F.array_distinct("symbols")).alias("symbol"),
    ).dropna(subset="symbol")
    symbol_stats = materialize(
        entries.groupBy("symbol").agg(
            F.count("*").alias("watchers"),
            F.max(F.struct("length", "uid"))["uid"].alias("longest"),
        )
    )
    pairs = _count_cooccurrences(
        lookup_join(entries, symbol_stats, ["symbol"]).filter("uid != longest"),
        min_overlap,
    )

    for side, other_side in ("ab", "ba"):
        side_stats = symbol_stats.toDF(
            f"symbol_{side}", f"watchers_{side}", f"longest_{side}"
        )
        join_keys = [f"longest_{side}", f"symbol_{other_side}"]
        memberships = entries.select("uid", "symbol", F.lit(True)).toDF(
            *join_keys, f"in_longest_{side}"
        )
        pairs = lookup_join(
            lookup_join(pairs, side_stats, [f"symbol_{side}"]),
            memberships,
            join_keys,
            "left",
        )

    def to_int_flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    in_second_list = F.col("in_longest_b") & (F.col("longest_a") != F.col("longest_b"))
    shared_count = (
        F.col("together")
        + to_int_flag(F.col("in_longest_a"))
        + to_int_flag(in_second_list)
    )
    union_count = F.col("watchers_a") + F.col("watchers_b") - shared_count
    return pairs.filter(
        (shared_count >= MIN_SHARED_WATCHERS)
        & _meets_min_ratio(shared_count, union_count, min_overlap)
    ).select(
        *_PAIR,
        shared_count.alias("shared_watchers"),
        "watchers_a",
        "watchers_b",
        (shared_count / union_count).alias("overlap"),
    )


def find_cowatch_groups(
    watchlists: DataFrame, min_overlap: Fraction = MIN_GROUP_OVERLAP
) -> DataFrame:
    """Group symbols into connected components of the co-watch graph, each keyed by its smallest symbol."""
    edges = materialize(cowatched_pairs(watchlists, min_overlap).select(*_PAIR))

    endpoints = edges.select(F.explode(F.array(*_PAIR)).alias("symbol"))
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("links"))
    members = connected_components(edges).withColumnRenamed("node", "symbol")
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_key"), F.count("*").alias("group_size")
    )
    grouped_symbols = lookup_join(members, groups, ["component"]).join(
        degrees, "symbol"
    )
    return grouped_symbols.select("symbol", "group_key", "group_size", "links")
