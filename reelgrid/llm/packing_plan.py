"""Which lengths share a sequence: bin packing of a histogram of lengths.

Long items are sorted, cut into groups of equal number and rounded up to the longest of their group,
which leaves few sizes.  Linear programming over configurations (sets of sizes that fit a sequence)
says how often to use each one; actual items then take the places of the rounded ones, and all that is
left goes where it fits best, longest first.  The work depends on the number of distinct lengths, not
of items: sequences that are filled alike are handled as one block.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Items longer than this share of a sequence are grouped; no configuration holds more than three.
LONG_SHARE = 1 / 4
GROUPS = 128


@dataclass
class Plan:
    """Where the items of each length go, and how many sequences there are.

    A placement (length, first, sequence, each, offset) takes the items of a length from number
    `first` on: `each` items to a sequence, side by side from `offset`.
    """

    room: int
    sequences: int = 0
    placements: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def place(self, taken: np.ndarray, length: int, sequence: int, blocks: int, each: int, offset: int) -> None:
        self.placements.append((length, int(taken[length]), sequence, each, offset))
        taken[length] += blocks * each

    def table(self) -> np.ndarray:
        """All placements, ordered by length and first item."""
        return np.array(sorted(self.placements), dtype=np.int64).reshape(-1, 5)


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The set of sizes of greatest worth that fits `room`."""
    best, chosen = np.zeros(room + 1), []
    for _ in range(int(room // sizes.min())):
        longer, pick = best.copy(), np.full(room + 1, -1)
        for k, size in enumerate(sizes):
            value = best[:room + 1 - size] + worth[k]
            better = value > longer[size:] + 1e-12
            longer[size:][better] = value[better]
            pick[size:][better] = k
        chosen.append(pick)
        if (pick < 0).all():
            break
        best = longer
    counts, left = np.zeros(len(sizes)), room
    for pick in reversed(chosen):
        if pick[left] >= 0:
            counts[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(counts @ worth), counts


def configurations(sizes: np.ndarray, wanted: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (rows: items of each size) and how often to use each, in fractions.

    Starts with one size to a sequence, and swaps in the best new configuration while one helps.
    """
    basis = np.diag(room // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        use = np.linalg.solve(basis.T, wanted)
        worth = np.linalg.solve(basis, np.ones(len(sizes)))
        value, new = _best_configuration(sizes, np.maximum(worth, 0), room)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis.T, new)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.maximum(change, 1e-9), np.inf)
        basis[ratio.argmin()] = new
    return basis, np.maximum(np.linalg.solve(basis.T, wanted), 0)


def plan_sequences(counts: np.ndarray, room: int, groups: int = GROUPS) -> Plan:
    """A plan for `counts[length]` items of each length from 1 to `room`."""
    plan, taken = Plan(room), np.zeros(room + 1, dtype=np.int64)
    free: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]  # blocks of sequences by free room
    long = np.arange(room, int(room * LONG_SHARE), -1)
    ends = counts[long].cumsum()
    if ends[-1]:
        # Group g holds the long items from cuts[g] to cuts[g + 1], the longest first.
        cuts = np.unique(np.linspace(0, ends[-1], groups + 1).astype(np.int64))
        rounded = long[np.searchsorted(ends, cuts[:-1], "right")]
        first = np.flatnonzero(np.diff(rounded, prepend=-1))  # groups of one size are one
        cuts, rounded = np.append(cuts[first], cuts[-1]), rounded[first]
        sets, use = configurations(rounded, np.diff(cuts).astype(float), room)
        at = cuts[:-1].copy()  # next item of each group
        for items, copies in zip(sets.astype(int), np.floor(use + 1e-6).astype(np.int64)):
            held = np.flatnonzero(items)
            copies = int(min([copies, *((cuts[held + 1] - at[held]) // items[held])]))
            if copies <= 0:
                continue
            blocks = [(plan.sequences, copies, 0)]
            plan.sequences += copies
            for group in np.repeat(held, items[held]):
                filled = []
                for start, number, used in blocks:
                    while number:
                        run = int(np.searchsorted(ends, at[group], "right"))
                        part, length = int(min(number, ends[run] - at[group])), int(long[run])
                        plan.place(taken, length, start, part, 1, used)
                        filled.append((start, part, used + length))
                        at[group] += part
                        start, number = start + part, number - part
                blocks = filled
            for start, number, used in blocks:
                free[room - used].append((start, number))
    for length in np.flatnonzero(counts - taken)[::-1].tolist():
        left = int(counts[length] - taken[length])
        while left:
            space = next((r for r in range(length, room + 1) if free[r]), None)
            if space is None:
                space, new = room, -(-left // (room // length))
                free[room].append((plan.sequences, new))
                plan.sequences += new
            start, number = free[space].pop()
            each = min(space // length, left)
            full = min(number, left // each)
            plan.place(taken, length, start, full, each, room - space)
            left -= full * each
            free[space - each * length].append((start, full))
            if number > full:
                free[space].append((start + full, number - full))
    return plan
