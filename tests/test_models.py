"""Models and estimates, measured on held-out data or against the exact answer."""

import random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barflow.models import anomalies, forecasts, neighbours, suggestions
from barflow.operators.returns import daily_returns
from barflow.queries import market, models
from barflow.queries.sql import load_statement
from barflow.sources.schemas import WATCHLISTS
from tests.helpers import (
    NAN,
    day,
    rows,
    make_price_series,
    settings,
    table,
    create_duckdb_connection,
    values,
)

CUTOFF = pd.Timestamp(models.TRAINING_CUTOFF)


def to_pandas(result) -> pd.DataFrame:
    return result.toArrow().to_pandas(date_as_object=False)


def generate_random_walk(seed: int, days: int) -> list[float]:
    return (
        (100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, days).cumsum()))
        .round(2)
        .tolist()
    )


@pytest.fixture(scope="module")
def returns(database) -> pd.DataFrame:
    return database.sql(load_statement("daily_returns")).order("symbol, date").df()


def test_the_next_move_is_predicted_better_than_by_chance(spark, data_dir, returns):
    held_out = returns.assign(next=returns.groupby("symbol").daily_return.shift(-1))[
        returns.date >= CUTOFF
    ]
    scored = held_out.merge(
        to_pandas(models.next_move_model(spark, data_dir)), how="outer", validate="1:1"
    )
    assert len(scored) == len(held_out) and scored.p_up.between(0, 1).all()
    rose = scored.p_up[scored.next > 0].to_numpy()
    fell = scored.p_up[scored.next <= 0].to_numpy()
    assert (rose[:, None] > fell).mean() > 0.54


def test_the_volatility_forecast_beats_a_constant(spark, data_dir, returns):
    by_symbol = returns.groupby("symbol")
    target = by_symbol.daily_return.transform(
        lambda moves: moves.abs().rolling(20).mean().shift(-20)
    )
    constant = target[by_symbol.date.shift(-20) < CUTOFF].median()
    held_out = returns.assign(target=target)[returns.date >= CUTOFF]
    scored = held_out.merge(
        to_pandas(models.volatility_forecast(spark, data_dir)),
        how="outer",
        validate="1:1",
    )
    assert len(scored) == len(held_out) and scored.forecast.between(0, 1).all()
    assert (scored.forecast - scored.target).abs().median() < 0.75 * (
        constant - scored.target
    ).abs().median()


@pytest.mark.parametrize(
    "predict", [forecasts.next_move_probabilities, forecasts.volatility_forecast]
)
def test_no_later_bar_influences_a_prediction(spark, predict):
    closes = {
        "A": generate_random_walk(1, 120),
        "B": generate_random_walk(2, 120),
        "FLAT": [1.0] * 120,
        "ODD": [1, None, 0, NAN, 1e9, 2] * 20,
    }
    whole = rows(predict(make_price_series(spark, **closes), day(90)))
    cut = rows(
        predict(
            make_price_series(
                spark, **{name: days[:91] for name, days in closes.items()}
            ),
            day(90),
        )
    )
    assert len(cut) == 4
    assert [row for row in whole if row[1] == day(90)] == [
        pytest.approx(row) for row in cut
    ]


@pytest.mark.parametrize(
    "predict", [forecasts.next_move_probabilities, forecasts.volatility_forecast]
)
@pytest.mark.parametrize(
    "cutoff", [0, 25], ids=["nothing to learn from", "one outcome only"]
)
def test_forecasts_cope_with_a_useless_history(spark, predict, cutoff):
    predictions = [
        row[-1]
        for row in rows(predict(make_price_series(spark, FLAT=[1.0] * 30), day(cutoff)))
    ]
    assert len(predictions) == min(29, 30 - cutoff) and all(
        0 <= value <= 1 for value in predictions
    )


def test_the_volatility_forecast_follows_a_series_that_really_moves_wildly(spark):
    prices = make_price_series(
        spark,
        WILD=[1, 2] * 60,
        **{f"CALM{seed}": generate_random_walk(seed, 120) for seed in range(20)},
    )
    predicted = forecasts.volatility_forecast(prices, day(90))
    assert (
        values(predicted.where("symbol = 'WILD'"), "forecast")
        == [pytest.approx(0.75, abs=0.05)] * 30
    )
    assert max(values(predicted.where("symbol != 'WILD'"), "forecast")) < 0.025


def test_return_quantiles_are_within_half_a_percent_of_rank(spark, data_dir, returns):
    months = dict(
        list(
            returns.groupby(
                ["asset_type", returns.date.dt.to_period("M").dt.start_time]
            ).daily_return
        )
    )
    estimates = to_pandas(market.return_quantiles_approx(spark, data_dir))
    assert len(estimates) == 5 * len(months)
    for row in estimates.itertuples():
        moves = months[row.asset_type, row.month_start]
        assert row.observations == len(moves)
        assert (moves < row.approx_return).sum() <= (row.percent + 0.5) / 100 * len(
            moves
        ) + 1
        assert (moves <= row.approx_return).sum() >= (row.percent - 0.5) / 100 * len(
            moves
        ) - 1


def test_clusters_explain_most_of_the_variance(spark, data_dir, database):
    result = (
        to_pandas(models.symbol_clusters(spark, data_dir))
        .set_index("symbol")
        .sort_index()
    )
    profiles = (
        database.sql(load_statement("symbol_profiles"))
        .df()
        .set_index("symbol")
        .sort_index()
    )
    pd.testing.assert_frame_equal(result.drop(columns="cluster"), profiles, rtol=1e-12)

    points = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centres = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), result.cluster].sum()
        <= 0.5 * (points**2).to_numpy().sum()
    )


def test_neighbours_are_nearly_the_best_and_their_similarity_is_exact(
    spark, large_data_dir
):
    moves = (
        create_duckdb_connection(large_data_dir)
        .sql(load_statement("daily_returns"))
        .filter("date >= '2024-07-01'")
        .df()
    )
    vectors = (
        moves.pivot(index="symbol", columns="date", values="daily_return")
        .dropna(thresh=60)
        .fillna(0)
    )
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    exact = vectors @ vectors.T - 9 * np.eye(len(vectors))

    found = rows(models.similar_symbols_approx(spark, large_data_dir))
    assert [row[:2] for row in found] == [
        (symbol, place) for symbol in sorted(exact.index) for place in range(1, 6)
    ]
    assert len({(symbol, neighbour) for symbol, _, neighbour, _ in found}) == len(found)
    similarities = np.array([similarity for *_, similarity in found])
    np.testing.assert_allclose(
        similarities,
        [exact.at[symbol, other] for symbol, _, other, _ in found],
        atol=1e-9,
    )
    assert (np.diff(similarities.reshape(-1, 5)) <= 0).all()
    assert similarities.mean() > np.sort(exact.to_numpy())[:, -5:].mean() - 0.01


def test_the_search_over_many_blocks_goes_on_until_little_is_lost(spark, monkeypatch):
    generator = np.random.default_rng(0)
    market_part, groups, noise = (
        generator.normal(size=(count, 100)) for count in (1, 500, 4000)
    )
    moves = 0.4 * market_part + 0.65 * groups.repeat(8, axis=0) + 0.65 * noise
    symbols, days = np.indices(moves.shape).reshape(2, -1)
    made_up = pa.table(
        {
            "symbol": symbols.astype(str),
            "date": map(day, days.tolist()),
            "daily_return": moves.ravel(),
        }
    )
    unit = moves / np.linalg.norm(moves, axis=1, keepdims=True)

    monkeypatch.setattr(neighbours, "_DIRECTIONS", 32)
    found = values(
        neighbours.similar_symbols(
            spark.createDataFrame(made_up), day(0), block_rows=64
        ),
        "similarity",
    )
    assert len(found) == 5 * len(moves)
    assert np.mean(found) > np.sort(unit @ unit.T)[:, -6:-1].mean() - 0.025


def test_with_few_symbols_all_others_are_neighbours(spark):
    moves = daily_returns(
        make_price_series(
            spark,
            A=[1, 2, 2],
            TWIN=[3, 6, 6],
            LATE=[1, 1, 2],
            FLAT=[1, 1, 1],
            SHORT=[1, 2],
        )
    )
    found = neighbours.similar_symbols(moves, day(0), min_observations=2)
    assert found.count() == 6
    assert rows(found.where("symbol = 'A'")) == [
        ("A", 1, "TWIN", 1),
        ("A", 2, "LATE", 0),
    ]


def test_suggestions_are_added_more_often_than_the_most_watched_symbols(
    spark, data_dir, database
):
    watched = database.sql(load_statement("watched")).df()
    lists = watched.groupby("uid").symbol.agg(set)
    chart = list(
        watched.symbol.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    adds = (
        database.sql(load_statement("clean_edits"))
        .filter("edit_type = 'add'")
        .df()
        .groupby("uid")
        .symbol.agg(set)
    )
    wanted = {
        uid: new
        for uid in lists.index
        if (new := (adds.get(uid, set()) & set(chart)) - lists[uid])
    }

    suggested = (
        to_pandas(models.watchlist_suggestions(spark, data_dir))
        .sort_values("place")
        .groupby("uid")
    )
    offers = suggested.symbol.agg(set)
    assert (
        list(offers.index) == list(lists.index)
        and suggested.score.is_monotonic_decreasing.all()
    )
    for uid, own in lists.items():
        assert (
            len(offers[uid] - own) == len(offers[uid]) == min(5, len(chart) - len(own))
        )

    hits = sum(bool(offers[uid] & new) for uid, new in wanted.items())
    baseline = sum(
        bool(new.intersection([s for s in chart if s not in lists[uid]][:5]))
        for uid, new in wanted.items()
    )
    assert hits > baseline
    assert rows(
        models.suggestion_hit_rates(spark, data_dir), "method", "rated_users", "hits"
    ) == [
        ("model", len(wanted), hits),
        ("most_watched", len(wanted), baseline),
    ]


def test_suggestions_run_out_with_the_candidates_in_blocks_of_any_size(spark):
    lists = [
        ("all", ["A", "B", "C"]),
        ("two", ["A", "B", "A"]),
        ("one", ["C", None]),
        ("none", [None]),
        ("null", None),
    ]
    with settings(spark, {suggestions.SCORED_ROWS.key: 1}):
        suggested = suggestions.watchlist_suggestions(table(spark, WATCHLISTS, lists))
    assert rows(suggested, "uid", "symbol") == [
        ("one", "A"),
        ("one", "B"),
        ("two", "C"),
    ]
    assert rows(suggested, "uid", "place") == [("one", 1), ("one", 2), ("two", 1)]
    assert suggestions.watchlist_suggestions(
        table(spark, WATCHLISTS, lists[3:])
    ).isEmpty()


@pytest.mark.parametrize(
    ("decay", "most_scores"),
    [(1.0, 10), (0.0, 35)],
    ids=["few long symbols", "all alike"],
)
def test_users_meet_few_symbols_and_still_get_the_best_of_all(
    spark, decay, most_scores
):
    generator = np.random.default_rng(4)
    tastes = np.column_stack([generator.normal(size=(60, 6)), np.ones(60)])
    traits = generator.normal(size=(800, 7)) / np.arange(1, 801)[:, None] ** decay
    traits[:, -1] = generator.random(800) / 1000
    lists = [generator.choice(800, 3, replace=False) for _ in tastes]
    # One user goes by popularity alone, and one already watches all the long symbols.
    tastes[0, :-1], lists[1] = 0, np.arange(300)
    listed = [
        (str(user), list(map(str, own)), tastes[user]) for user, own in enumerate(lists)
    ]
    users = table(
        spark, "uid string, symbols array<string>, features array<double>", listed
    )
    symbols = table(
        spark,
        "symbol string, features array<double>",
        zip(map(str, range(800)), traits),
    )
    with settings(spark, {suggestions.SCORED_ROWS.key: 8}):
        scored = to_pandas(
            suggestions._compute_top_scores(users, symbols, 5)
        ).sort_values("score", ascending=False)

    assert len(scored) <= most_scores * len(tastes)
    for user, scores in enumerate(tastes @ traits.T):
        scores[lists[user]] = -np.inf
        best = np.argsort(-scores)[:5]
        found = scored[scored.uid == str(user)].head(5)
        assert list(found.symbol) == list(map(str, best)) and list(
            found.score
        ) == pytest.approx(scores[best])


def test_shifted_decimals_stand_out_and_their_neighbours_do_not(spark):
    # Made-up faults in an otherwise ordinary series; the fixed rules see none of the first four.
    closes = generate_random_walk(3, 200)
    shifts = {0: 1, 50: -2, 51: -2, 199: -1}
    for number, power in shifts.items():
        closes[number] *= 10.0**power
    closes[120], closes[130] = 0, None
    tiny = random.Random(8).choices([1e-6, 1e-6, 1e-6, 2e-6], k=50)
    prices = make_price_series(spark, A=closes, TINY=tiny, FLAT=[5] * 30, SINGLE=[1])

    scores = anomalies.bar_anomaly_scores(prices)
    assert rows(
        scores.where("is_suspect"),
        "symbol",
        "date",
        "decimal_shift",
        "reason",
        "fails_rules",
    ) == [("A", day(number), power, "close", False) for number, power in shifts.items()]
    assert (
        all(score >= 0 for score in values(scores, "score"))
        and scores.count() == prices.count()
    )


def test_many_short_lists_are_fitted_in_no_more_blocks_than_their_entries_need(spark):
    lists = spark.range(100_000).selectExpr(
        "string(id) AS uid", "array(string(id % 7)) AS symbols"
    )

    def blocks() -> int:
        with patch.object(
            suggestions.ALS, "fit", autospec=True, side_effect=InterruptedError
        ) as fit:
            with pytest.raises(InterruptedError):
                suggestions.watchlist_suggestions(lists)
        return fit.call_args.args[0].getNumItemBlocks()

    assert blocks() == 8
    with patch.object(suggestions, "BLOCK_ENTRIES", 5000):
        assert blocks() == 20
