"""Bin packing of whole-number sizes by branch and bound over bin completions.

What is packed is a histogram: how many items there are of each size. A pattern
(the sizes that share a bin) is applied as often as the histogram allows, so the
work depends on the number of sizes and not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

Pattern = tuple[int, ...]  # sizes in one bin, largest first
Packing = list[tuple[Pattern, int]]  # patterns and the number of bins that follow each

BRANCHES = 4
SEARCH_NODES = 20_000
FILLING_VISITS = 400
DEEP_ITEMS = 3


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best-fit decreasing: each item goes to the fullest open bin that has room."""
    open_bins: dict[int, Packing] = {capacity: []}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, bins in open_bins.items() if r >= size and bins), default=capacity)
            pattern, available = open_bins[room].pop() if room < capacity else ((), left)
            each = min(room // size, left)
            used = min(available, left // each)
            if used < available and pattern:
                open_bins[room].append((pattern, available - used))
            open_bins.setdefault(room - each * size, []).append((pattern + (size,) * each, used))
            left -= each * used
    return [entry for bins in open_bins.values() for entry in bins]


def _fillings(counts: dict[int, int], room: int) -> list[tuple[int, Pattern]]:
    """The fillings of ``room`` with least waste, (waste, sizes), without those that another one dominates.

    One item that fills the room exactly dominates every other filling, so it is
    then the only answer. The first few items are varied, later ones follow
    greedily.
    """
    if counts.get(room):
        return [(0, (room,))]
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    if not sizes:
        return [(room, ())]
    found: dict[Pattern, int] = {}
    visits = 0
    exact = set()  # fillings found without waste

    def extend(chosen: Pattern, left: int, first: int) -> None:
        nonlocal visits
        visits += 1
        if left and left <= (chosen[-1] if chosen else left) and counts.get(left, 0) > chosen.count(left):
            found[chosen + (left,)] = 0
            exact.add(chosen + (left,))
            return
        fitted = False
        for k in range(first, len(sizes)):
            size = sizes[k]
            if size <= left and counts[size] > chosen.count(size):
                if fitted and (visits > FILLING_VISITS or len(chosen) >= DEEP_ITEMS or len(exact) >= BRANCHES):
                    return
                fitted = True
                if len(chosen) < DEEP_ITEMS:
                    extend(chosen + (size,), left - size, k)
                else:
                    rest, room_left = list(chosen), left
                    for other in sizes[k:]:
                        take = min(room_left // other, counts[other] - rest.count(other))
                        rest += [other] * take
                        room_left -= take * other
                    found[tuple(rest)] = room_left
                    if not room_left:
                        exact.add(tuple(rest))
        if not fitted:
            found[chosen] = left
            if not left:
                exact.add(chosen)

    extend((), room, 0)
    ranked = sorted((waste, tuple(-s for s in sizes_)) for sizes_, waste in found.items())
    # A single item dominates any filling whose sum it reaches.
    single = max((-f[0] for _, f in ranked if len(f) == 1), default=0)
    kept = [(waste, tuple(-s for s in f)) for waste, f in ranked if len(f) == 1 or room - waste > single]
    return kept[:BRANCHES]


def _options(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, Pattern]]:
    largest = max(s for s, n in counts.items() if n)
    counts[largest] -= 1
    fillings = _fillings(counts, capacity - largest)
    counts[largest] += 1
    return iter([(waste, (largest, *filling)) for waste, filling in fillings])


def pack(counts: dict[int, int], capacity: int, search_nodes: int = SEARCH_NODES) -> Packing:
    """Patterns that place every item of the histogram in as few bins as the search finds.

    The incumbent is the best-fit packing. The search completes the bin of the
    largest item left in each promising way, and gives up a branch once its waste
    rules out a packing with fewer bins. It ends at the volume bound, which no
    packing can beat, or after ``search_nodes`` bins or groups of bins.
    """
    counts = {s: n for s, n in counts.items() if n}
    total = sum(s * n for s, n in counts.items())
    best = best_fit(counts, capacity)
    fewest, bound = sum(n for _, n in best), -(-total // capacity)
    path: list[tuple[Pattern, int, int]] = []
    levels = [_options(counts, capacity)] if counts else []
    wasted = nodes = 0
    while levels and fewest > bound and nodes < search_nodes:
        option = next(levels[-1], None)
        if option is None:
            levels.pop()
            if path:
                pattern, times, waste = path.pop()
                wasted -= waste
                for size in pattern:
                    counts[size] += times
            continue
        nodes += 1
        waste, pattern = option
        allowed = (fewest - 1) * capacity - total - wasted
        times = min(counts[s] // pattern.count(s) for s in set(pattern))
        times = min(times, allowed // waste) if waste else times
        if times <= 0:
            continue
        for size in pattern:
            counts[size] -= times
        wasted += times * waste
        path.append((pattern, times, times * waste))
        if any(counts.values()):
            levels.append(_options(counts, capacity))
        else:
            best = [(p, n) for p, n, _ in path]
            fewest = sum(n for _, n in best)
            levels.append(iter(()))
    return best
