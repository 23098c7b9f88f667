"""How to fill sequences from a histogram of lengths, by a linear program over configurations.

A configuration says how many pieces of each size share a sequence. The linear
program covers all pieces with as few configurations as possible; it has far
too many to list, so multiplicative weights solve it: a size's price falls each time
it is covered, and a knapsack by dynamic programming finds the configuration
worth most at the current prices. The result is rounded to whole sequences,
and short pieces fill the gaps by best fit.

Only counts per length come in, so the work depends on the room of a sequence,
not on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Sizes that the linear program tells apart; lengths between two of them count as the larger.
SIZES = 256
#: Pieces below this share of a sequence fill gaps and stay out of the program.
SHORT = 1 / 16
#: How many places of a configuration to leave to best fit; each is tried.
OPEN_PLACES = (0, 1, 2, 4, 8)
ROUNDS = 500
STEP = 0.5


def best_configuration(price: np.ndarray) -> np.ndarray:
    """How often to take each size so that the total price is greatest; ``price[s]`` is that of size s, the last size fills a sequence.

    The knapsack's table for up to twice as many pieces follows from two of the last one.
    """
    room = len(price) - 1
    total = np.arange(room + 1)
    rest = total[:, None] - total[None, :]
    fits = rest >= 0
    rest = np.where(fits, rest, 0)
    value, steps = np.maximum(price, 0.0), []
    single = np.where(price > 0, total, 0)
    while True:
        both = np.where(fits, value[rest] + value[None, :], -1.0)
        half = both.argmax(axis=1)
        more = both[total, half]
        if not (more > value + 1e-12).any():
            break
        steps.append(np.where(more > value + 1e-12, half, 0))
        value = np.maximum(more, value)
    parts = np.array([int(np.argmax(value))])
    for half in reversed(steps):
        parts = np.concatenate([half[parts], parts - half[parts]])
    return np.bincount(single[parts], minlength=room + 1) * (total > 0)


def covering_configurations(demand: np.ndarray, rounds: int = ROUNDS) -> tuple[list[tuple[np.ndarray, float]], np.ndarray]:
    """Configurations with the number of sequences each takes in the program's solution, and the average prices."""
    wanted = demand > 0
    size = np.arange(len(demand)) / (len(demand) - 1)
    covered, prices = np.zeros(len(demand)), np.zeros(len(demand))
    found: dict[bytes, float] = {}
    for _ in range(rounds):
        least = covered[wanted].min()
        price = np.where(wanted, size * np.exp(-STEP * (covered - least)), 0)
        prices += price / price.max()
        take = best_configuration(price)
        some = take > 0
        times = (demand[some] / take[some]).min()
        covered[some] += times * take[some] / demand[some]
        found[take.tobytes()] = found.get(take.tobytes(), 0.0) + times
    share = 1 / max(covered[wanted].mean(), 1.0)
    chosen = sorted(found.items(), key=lambda x: (-x[1], x[0]))
    return [(np.frombuffer(take, np.int64), times * share) for take, times in chosen], prices


def whole_configurations(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Round the program's solution to whole sequences that take every piece counted in ``demand`` exactly once."""
    left, out = demand.copy(), []
    if not left.any():
        return out
    solved, prices = covering_configurations(demand)

    def use(take: np.ndarray, most: float) -> None:
        some = take > 0
        times = int(min(most, (left[some] // take[some]).min()))
        if times > 0:
            left[some] -= times * take[some]
            out.append((take, times))

    for take, times in solved:
        use(take, times)
    while left.any():
        take = np.minimum(best_configuration(np.where(left > 0, prices, 0)), left)
        if not take.any():  # priced at nothing: take the largest piece left
            take[np.flatnonzero(left)[-1]] = 1
        room = len(take) - 1 - int(take @ np.arange(len(take)))
        while room > 0 and len(fit := np.flatnonzero((left - take)[:room + 1] > 0)):
            take[fit[-1]] += 1
            room -= int(fit[-1])
        use(take, np.inf)
    return out


@dataclass
class PackingPlan:
    """Where pieces go: of ``length``, those numbered ``first`` and on go to sequences ``sequence`` and on, at ``offset``."""

    room: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int]] = field(default_factory=list)
    _gaps: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def _place(self, length: int, first: int, sequence: int, count: int, gap: int) -> None:
        self.slots.append((length, first, sequence, self.room - gap))
        if gap > length:
            self._gaps.setdefault(gap - length, []).append((sequence, count))

    def arrays(self) -> np.ndarray:
        """The slots as four rows of numbers, in order of length and first piece."""
        slots = np.array(sorted(self.slots), np.int64).reshape(-1, 4)
        return np.ascontiguousarray(slots.T)


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Plan sequences of ``len(counts) - 1`` tokens for ``counts[n]`` pieces of n tokens each.

    Rounding lengths up to sizes wastes a little room in each sequence. Some places of a
    configuration, its smallest, may be left to best fit, which knows the exact lengths.
    The plan with the fewest sequences is taken.
    """
    counts = counts.astype(np.int64)
    counts[0] = 0
    room = len(counts) - 1
    unit = -(-room // SIZES)
    size = np.minimum(-(-np.arange(room + 1) // unit), room // unit)
    long = np.arange(room + 1) > SHORT * room
    chosen = whole_configurations(np.bincount(size[long], counts[long], room // unit + 1).astype(np.int64))
    return min((_exact_plan(counts, size, long, chosen, n) for n in OPEN_PLACES), key=lambda plan: plan.sequences)


def _exact_plan(counts: np.ndarray, size: np.ndarray, long: np.ndarray, chosen: list[tuple[np.ndarray, int]], left_open: int) -> PackingPlan:
    room = len(counts) - 1
    plan, left, taken = PackingPlan(room), counts.copy(), np.zeros(room + 1, np.int64)
    for take, times in chosen:
        # Each place of the configuration takes pieces of its size, longest first; cut where any place changes its length.
        places, order = [], np.repeat(np.arange(len(take)), take)[::-1]
        for s in order[:max(len(order) - left_open, 1)]:
            lengths, need, runs = np.flatnonzero((size == s) & long & (left > 0))[::-1], times, []
            for n in lengths:
                some = min(need, int(left[n]))
                runs.append((times - need, int(n), int(taken[n])))
                left[n], taken[n], need = left[n] - some, taken[n] + some, need - some
                if not need:
                    break
            places.append(runs)
        cuts = sorted({begin for runs in places for begin, _, _ in runs})
        for begin, end in zip(cuts, [*cuts[1:], times], strict=True):
            gap = room
            for runs in places:
                since, n, first = max(r for r in runs if r[0] <= begin)
                plan.slots.append((n, first + begin - since, plan.sequences + begin, room - gap))
                gap -= n
            if gap:
                plan._gaps.setdefault(gap, []).append((plan.sequences + begin, end - begin))
        plan.sequences += times
    open_ = np.zeros(room + 1, bool)
    open_[list(plan._gaps)] = True
    for n in np.flatnonzero(left)[::-1]:
        n = int(n)
        while left[n]:
            gap = n + int(np.argmax(open_[n:]))
            if not open_[gap]:
                gap, new = room, -(-int(left[n]) // (room // n))
                plan._gaps.setdefault(room, []).append((plan.sequences, new))
                plan.sequences += new
            sequence, count = plan._gaps[gap].pop()
            some = min(count, int(left[n]))
            if some < count:
                plan._gaps[gap].append((sequence + some, count - some))
            plan._place(n, int(taken[n]), sequence, some, gap)
            left[n], taken[n] = left[n] - some, taken[n] + some
            open_[gap] = bool(plan._gaps[gap])
            if gap > n:
                open_[gap - n] = True
    return plan
