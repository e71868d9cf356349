"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import mean, pvariance


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


def _sqrt(value: Fraction) -> Fraction:
    """Return the square root, exact if it is rational and accurate to 40 decimal places otherwise."""
    return Fraction(
        math.isqrt(value.numerator * value.denominator * 10**80),
        value.denominator * 10**40,
    )


def _exponential_smoothing(
    inputs: Sequence[Fraction | None], span: int
) -> list[Fraction | None]:
    outputs = list(inputs[:1])
    for value in inputs[1:]:
        prev = outputs[-1]
        outputs.append(
            None
            if None in (value, prev)
            else round_half_away_from_zero(prev + (value - prev) * 2 / (span + 1), 6)
        )
    return outputs


def _mean_ignoring_nulls(closes: Iterable[Fraction | None]) -> Fraction | None:
    non_null_closes = [close for close in closes if close is not None]
    return mean(non_null_closes) if non_null_closes else None


def indicators(days: Sequence[Sequence[float | None]]) -> list[tuple]:
    """Compute the eleven indicators for one symbol in exact arithmetic, given the stored closes for each day."""
    closes_by_day = [
        [None] * closes.count(None)
        + sorted(Fraction(repr(close)) for close in closes if close is not None)
        for closes in days
    ]
    closes = [_mean_ignoring_nulls(day_closes) for day_closes in closes_by_day]
    fast_ema = _exponential_smoothing(closes, 12)
    slow_ema = _exponential_smoothing(closes, 26)
    macd_line = [
        None if fast is None else round_half_away_from_zero(fast - slow, 6)
        for fast, slow in zip(fast_ema, slow_ema)
    ]
    signal_line = _exponential_smoothing(macd_line, 9)

    results, all_closes, non_null_closes = [], [], []
    for i, close in enumerate(closes):
        all_closes += closes_by_day[i]
        smas = [_mean_ignoring_nulls(all_closes[-period:]) for period in (20, 50, 200)]
        rsi, macd, bands = None, [None] * 3, [None] * 2
        if macd_line[i] is not None:
            macd = [
                round_half_away_from_zero(value, 4)
                for value in (
                    macd_line[i],
                    signal_line[i],
                    macd_line[i] - signal_line[i],
                )
            ]
        if close is not None:
            non_null_closes.append(close)
            bands = [
                round_half_away_from_zero(
                    mean(non_null_closes[-20:])
                    + k * _sqrt(pvariance(non_null_closes[-20:])),
                    4,
                )
                for k in (2, -2)
            ]
            if changes := [
                curr - prev for prev, curr in pairwise(non_null_closes[-15:])
            ]:
                gains = sum(max(change, 0) for change in changes)
                total = sum(map(abs, changes))
                rsi = (
                    100
                    if gains == total
                    else round_half_away_from_zero(100 * gains / total, 2)
                )
        exact_values = [
            *[sma and round_half_away_from_zero(sma, 4) for sma in smas],
            fast_ema[i],
            slow_ema[i],
            rsi,
            *macd,
            *bands,
        ]
        results.append(
            tuple(None if value is None else float(value) for value in exact_values)
        )
    return results


def admitted(
    events: Iterable[tuple[datetime, int, str]], limit: int
) -> dict[int, bool]:
    """Return whether each (timestamp, ID, client) event is admitted under a per-client limit per minute."""
    admitted_times, decisions = defaultdict(list), {}
    for ts, event_id, client in sorted(set(events)):
        decisions[event_id] = (
            sum(
                ts - prev_ts <= timedelta(minutes=1)
                for prev_ts in admitted_times[client][-limit:]
            )
            < limit
        )
        if decisions[event_id]:
            admitted_times[client].append(ts)
    return decisions


def apply_watchlist_edits(
    watchlists: Mapping[str, list | None], edits: Iterable[tuple[object, str, str, str]]
) -> list[tuple]:
    """Return all watchlists after applying the (sort key, uid, edit type, symbol) edits in order."""
    current = defaultdict(
        list, {uid: list(symbols or []) for uid, symbols in watchlists.items()}
    )
    for _, uid, edit_type, symbol in sorted(set(edits)):
        if edit_type == "remove":
            current[uid] = [entry for entry in current[uid] if entry != symbol]
        elif symbol not in current[uid]:
            current[uid].append(symbol)
    return sorted(current.items())


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*[neighbours[node] for node in frontier]) - component
        unvisited -= component
        result.add(frozenset(component))
    return result
