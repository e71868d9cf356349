"""Tests for watchlist edits and co-watched symbols."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from barflow.operators import cowatch, watchlists
from barflow.operators.components import connected_components
from barflow.queries import streams
from barflow.queries import watchlists as queries
from barflow.queries.sql import load_statement
from barflow.session import TASK_LINKS
from barflow.sources.schemas import WATCHLIST_EDITS, WATCHLISTS
from tests import brute_force
from tests.helpers import NO_COALESCE_CONF, rows, settings, table

TYPED_SYMBOLS_SCHEMA = "uid string, symbol string, seq long"


def test_add_preserves_order_and_remove_ignores_missing_symbols(spark):
    additions = [
        ("u", " zed\xa0", 1),
        ("u", "abc", 2),
        ("u", "ZED", 3),
        ("blank", " ", 4),
        ("null", None, 5),
    ]
    after_add_df = watchlists.add_to_watchlists(
        table(spark, WATCHLISTS, []), table(spark, TYPED_SYMBOLS_SCHEMA, additions)
    )
    assert rows(after_add_df) == [("u", ["ZED", "ABC"])]
    after_remove_df = watchlists.remove_from_watchlists(
        after_add_df,
        table(
            spark, TYPED_SYMBOLS_SCHEMA, [("u", "other"), ("u", "zed"), ("new", "x")]
        ),
    )
    assert rows(after_remove_df) == [("new", []), ("u", ["ABC"])]


def test_missing_watchlist_defaults_to_empty(spark):
    watchlists_df = table(
        spark,
        WATCHLISTS,
        [("odd", ["a", None, "a"]), ("null", None), ("silent", ["B"])],
    )
    users_df = table(
        spark, "uid string", [("odd",), ("odd",), ("null",), ("ODD",), (None,)]
    )
    assert rows(watchlists.get_watchlists(watchlists_df, users_df)) == [
        ("ODD", []),
        ("null", []),
        ("odd", ["a", None, "a"]),
    ]


def test_random_edits_match_sequential_replay(spark):
    rng = random.Random(1)
    symbols_by_user = {
        f"u{n}": rng.choices(["A", "B", "C", "a", None], k=n % 7) if n % 9 else None
        for n in range(60)
    }
    edits = [
        (
            n,
            f"u{rng.randrange(10, 70)}",
            rng.choice(["add", "remove"]),
            rng.choice("ABCD"),
        )
        for n in range(500)
    ]
    delivered_edits = rng.sample(edits + edits[::3], k=len(edits + edits[::3]))
    result_df = watchlists.apply_edits(
        table(spark, WATCHLISTS, symbols_by_user.items()),
        table(spark, WATCHLIST_EDITS, delivered_edits),
    )
    assert rows(result_df) == brute_force.apply_watchlist_edits(symbols_by_user, edits)


@pytest.mark.parametrize(
    "query", [queries.watchlist_apply_edits, streams.watchlist_stream]
)
def test_sample_edits_match_sequential_replay(spark, data_dir, database, query):
    edits = (
        database.sql(load_statement("clean_edits"))
        .select("seq", "uid", "edit_type", "symbol")
        .fetchall()
    )
    symbols_by_user = dict(database.table("watchlists").fetchall())
    assert rows(query(spark, data_dir)) == brute_force.apply_watchlist_edits(
        symbols_by_user, edits
    )


def test_pair_counts_are_exact_across_tiles(spark, as_if_huge):
    rng = random.Random(2)
    symbols = [f"S{n}" for n in range(60)] + ["é", "", None]
    symbol_lists = [
        rng.choices(symbols, k=length)
        for length in [0, 1, 2, 2, 3, 5, 8, 9, 17, 40, 40, 200]
    ]
    symbol_lists += [symbol_lists[6], symbol_lists[6], None]
    pair_counts = Counter(
        pair
        for entries in symbol_lists
        for pair in combinations(sorted(set(entries or []) - {None}), 2)
    )
    pairs_df = cowatch.cowatched_pairs(
        table(
            spark,
            WATCHLISTS,
            [(str(n), entries) for n, entries in enumerate(symbol_lists)],
        )
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert rows(pairs_df, "symbol_a", "symbol_b", "shared_watchers") == expected


def test_large_watchlist_does_not_cause_pair_explosion(spark):
    watchlist_rows = [
        ("hoarder", [f"S{n}" for n in range(100_000)]),
        ("u", ["S2", "S1", "X"]),
        ("v", ["S1"]),
    ]
    assert rows(cowatch.cowatched_pairs(table(spark, WATCHLISTS, watchlist_rows))) == [
        ("S1", "S2", 2, 3, 2, 2 / 3)
    ]


def test_grouping_prunes_pairs_with_very_different_watcher_counts(spark):
    entry_rows = [
        ("u", 3, f"S{watcher_count}", watcher_count) for watcher_count in (3, 20, 21)
    ]
    entries_df = table(
        spark, "uid string, length int, symbol string, watchers long", entry_rows
    )
    assert rows(
        cowatch._count_cooccurrences(entries_df, cowatch.MIN_GROUP_OVERLAP)
    ) == [("S20", "S21", 1), ("S20", "S3", 1)]


@pytest.mark.parametrize(
    "task_links", [TASK_LINKS.default, 10], ids=["one task", "many passes"]
)
def test_connected_components_on_chain_star_and_random_edges(spark, task_links):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(400), k=400))) + [
        (-1, -n) for n in range(2, 300)
    ]
    edges += [tuple(rng.sample(range(1000, 1300), k=2)) for _ in range(150)]
    with settings(spark, {**NO_COALESCE_CONF, TASK_LINKS.key: task_links}):
        labels = rows(
            connected_components(
                table(spark, "a long, b long", [*edges, *edges[:9], (7, 7), (7, None)])
            )
        )
    components = {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }
    assert components == brute_force.components(edges)
    assert len(labels) == sum(map(len, components))


def test_cowatch_groups_are_connected_components_of_pairs_meeting_jaccard_threshold(
    spark, data_dir, database
):
    pairs = database.sql(load_statement("cowatched_pairs")).fetchall()
    edges = [
        (a, b)
        for a, b, shared, watchers_a, watchers_b, _ in pairs
        if 100 * shared >= 15 * (watchers_a + watchers_b - shared)
    ]
    degrees = Counter(symbol for edge in edges for symbol in edge)
    expected = [
        (s, min(group), len(group), degrees[s])
        for group in brute_force.components(edges)
        for s in group
    ]
    assert rows(queries.cowatch_groups(spark, data_dir)) == sorted(expected)
