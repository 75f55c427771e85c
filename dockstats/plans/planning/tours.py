"""Ordering the stops of one truck route. Runs inside a task, on a bounded number of stations."""

import numpy as np

# Halting costs about as much as driving this far, which keeps trucks from chasing single bikes.
_STOP_COST_M = 100.0


def plan_tour(
    metres: np.ndarray, surplus: np.ndarray, capacity: int, starts_tried: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The stations to visit, by index, and the bikes to load (or unload, if negative) at each.

    The best of `starts_tried` greedy tours, begun at the most outlying donors, is shortened by
    2-opt.
    """
    donors = np.flatnonzero(surplus > 0)
    if not len(donors) or not (surplus < 0).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = donors[np.argsort(-metres[donors].sum(axis=1), kind="stable")][
        :starts_tried
    ]
    tours = (_build_greedy_tour(metres, surplus, capacity, start) for start in starts)
    stops, loaded = min(tours, key=lambda tour: metres[tour[0][:-1], tour[0][1:]].sum())
    return _improve_with_two_opt(metres, stops, loaded, capacity)


def _build_greedy_tour(
    metres: np.ndarray, surplus: np.ndarray, capacity: int, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Always drive to where the most bikes can be handled per metre."""
    left = surplus.copy()
    to_collect = min(left[left > 0].sum(), -left[left < 0].sum())
    stops, loaded, on_board = [], [], 0
    while to_collect or on_board:
        possible = np.clip(left, -on_board, min(capacity - on_board, to_collect))
        stop = (
            np.argmax(np.abs(possible) / (metres[stops[-1]] + _STOP_COST_M))
            if stops
            else start
        )
        bikes = possible[stop]
        stops.append(stop)
        loaded.append(bikes)
        left[stop] -= bikes
        on_board += bikes
        to_collect -= max(bikes, 0)
    return np.array(stops, np.int64), np.array(loaded, np.int64)


def _improve_with_two_opt(
    metres: np.ndarray, stops: np.ndarray, loaded: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reverse stretches of the tour while that saves a metre and the load stays possible."""
    while True:
        tails, heads = stops[:-1], stops[1:]
        legs = metres[tails, heads]
        rewired = metres[np.ix_(tails, tails)] + metres[np.ix_(heads, heads)]
        for first, last in np.argwhere(np.triu(legs[:, None] + legs - rewired, 2) > 1):
            order = np.r_[: first + 1, last:first:-1, last + 1 : len(stops)]
            on_board = loaded[order].cumsum()
            if on_board.min() >= 0 and on_board.max() <= capacity:
                stops, loaded = stops[order], loaded[order]
                break
        else:
            return stops, loaded
