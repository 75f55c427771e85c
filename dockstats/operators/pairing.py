"""Closest-first pairing of a bounded block of stations. Runs inside a task."""

from collections.abc import Iterator

import numpy as np

from dockstats.functions.geo import EARTH_RADIUS_M


class Block:
    """Donors and receivers in order of their ids, with positions in degrees."""

    def __init__(
        self, is_donor: np.ndarray, lat: np.ndarray, lon: np.ndarray, metres: float
    ):
        self.is_donor = is_donor
        self._lat = lat
        self._lon = lon
        self._metres = metres
        self._narrowing = np.cos(np.radians(lat))

    def distances(self, station: int, others: np.ndarray) -> np.ndarray:
        north = np.sin(np.radians(self._lat[others] - self._lat[station]) / 2)
        east = np.sin(np.radians(self._lon[others] - self._lon[station]) / 2)
        narrowing = self._narrowing[station] * self._narrowing[others]
        half_chord = np.sqrt(north**2 + narrowing * east**2)
        return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1))

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """The donor, receiver and distance of each pair, if no other stations existed.

        Going from a station to its closest partner, and on from there, ends at two that prefer each
        other. They are paired, and the walk goes on from the one before them.
        """
        free = np.ones(len(self.is_donor), bool)
        for start in np.flatnonzero(self.is_donor):
            walk = [start] if free[start] else []
            while walk:
                station = walk[-1]
                others = np.flatnonzero(
                    free & (self.is_donor != self.is_donor[station])
                )
                apart = self.distances(station, others)
                if not len(in_reach := np.flatnonzero(apart <= self._metres)):
                    break
                closest = in_reach[millimetres(apart[in_reach]).argmin()]
                if walk[-2:-1] != [others[closest]]:
                    walk.append(others[closest])
                    continue
                ends = [walk.pop(), walk.pop()]
                free[ends] = False
                yield *(ends if self.is_donor[station] else ends[::-1]), apart[closest]

    def settle(
        self, horizon: np.ndarray
    ) -> tuple[list[tuple[int, int, float]], np.ndarray]:
        """The pairs that no outsider can undo, and the stations sure to stay alone.

        A station's `horizon` is the number of millimetres from which an outsider may be preferred
        to its partner here. The stations of a pair that is in doubt count as outsiders from then
        on.
        """
        horizon, alone, certain = horizon.copy(), np.ones(len(horizon), bool), []
        for pair in sorted(
            self.pairs(), key=lambda pair: (millimetres(pair[2]), *pair[:2])
        ):
            *ends, distance = pair
            alone[ends] = False
            if millimetres(distance) < horizon[ends].min():
                certain.append(pair)
                continue
            for station in ends:
                others = np.flatnonzero(self.is_donor != self.is_donor[station])
                apart = millimetres(self.distances(station, others))
                horizon[others] = np.minimum(horizon[others], apart)
        return certain, np.flatnonzero(alone & (horizon > millimetres(self._metres)))


def millimetres(metres):
    return np.floor(metres * 1000 + 0.5)
