"""Data mix allocation: capped weighted targets and Sainte-Laguë block apportionment."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``.

    If the caps sum to less than ``total``, every entry with a positive weight receives its cap.
    """
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    for i in sorted(active_indices, key=lambda i: caps[i] / Fraction(weights[i])):
        weight = Fraction(weights[i])
        share = min(remaining * weight / remaining_weight, caps[i])
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


def sainte_lague(
    weights: Sequence[float], total: int, caps: Sequence[int]
) -> list[int]:
    """Allocate ``total`` units by highest quotient ``weight / (2 * allocated + 1)``, up to ``caps``.

    Ties go to the lowest index. Increasing ``total`` never reduces an allocation. Each entry's
    guaranteed minimum is allocated up front, so the running time does not grow with ``total``.
    """
    min_units_per_weight = max(0, total - len(weights)) / (sum(weights) or 1)
    allocated = [
        min(cap, int(weight * min_units_per_weight))
        for weight, cap in zip(weights, caps, strict=True)
    ]

    def make_heap_entry(i: int) -> tuple[float, int]:
        return -weights[i] / (2 * allocated[i] + 1), i

    heap = [
        make_heap_entry(i)
        for i, weight in enumerate(weights)
        if weight and allocated[i] < caps[i]
    ]
    heapq.heapify(heap)
    remaining = total - sum(allocated)
    while remaining and heap:
        _, i = heapq.heappop(heap)
        allocated[i], remaining = allocated[i] + 1, remaining - 1
        if allocated[i] < caps[i]:
            heapq.heappush(heap, make_heap_entry(i))
    return allocated
