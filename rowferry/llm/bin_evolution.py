"""Single island of a grouping genetic algorithm for bin packing. Genes represent bins rather than individual items."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

# Maximum number of bins injected per crossover and removed per mutation.
INJECTED_BINS, DISSOLVED_BINS = 16, 48
# Maximum number of candidate items in each subset-sum subproblem.
SUBPROBLEM_ITEMS = 128

_COST = attrgetter("cost")


@dataclass(frozen=True)
class Packing:
    """A candidate bin packing solution.

    Attributes:
        bins: Bin ID of each item. IDs are contiguous.
        fills: Total item length in each bin.
        cost: Sort key, lower is better. Prefers fewer bins, then uneven fills, as nearly empty bins are easier to remove.
    """

    bins: np.ndarray
    fills: np.ndarray
    cost: tuple[int, int]

    @classmethod
    def of(cls, bins: np.ndarray, lengths: np.ndarray) -> Packing:
        """Build and score a packing from item-to-bin assignments, dropping empty bins."""
        used = np.bincount(bins) > 0
        fills = np.bincount(bins, lengths)[used].astype(np.int64)
        return cls(
            (np.cumsum(used, dtype=np.int32) - 1)[bins],
            fills,
            (len(fills), -int(fills @ fills)),
        )


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings. Item `lengths` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[Packing]:
        """Create the initial population: randomized packings plus best-fit decreasing as a guaranteed baseline."""
        heuristics = [self._best_fit, *[self._tight_fit] * (size - 1)]
        return [heuristic(np.full(len(self.lengths), -1)) for heuristic in heuristics]

    def is_optimal(self, packing: Packing) -> bool:
        """Return whether the bin count meets the lower bound implied by the total item length."""
        return (len(packing.fills) - 1) * self.capacity < packing.fills.sum()

    def evolve(
        self, population: list[Packing], size: int, max_iterations: int
    ) -> list[Packing]:
        """Run steady-state evolution, replacing the worst members with fitter offspring. Return packings best first."""
        population = _select_fittest(population, size)
        for _ in range(max_iterations):
            if self.is_optimal(population[0]):
                break
            recipient, donor = (
                population[self.random.integers(len(population), size=2).min()]
                for _ in range(2)
            )
            child = self.crossover(recipient, donor)
            population = _select_fittest(
                [*population, child, self.mutation(min(child, recipient, key=_COST))],
                size,
            )
        return population

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins into the recipient and reassign displaced items using best fit.

        Candidate bins contain items that are in less full bins in the recipient. Any recipient bin that
        contains an injected item is removed to avoid duplicates.
        """
        improves = donor.fills[donor.bins] > recipient.fills[recipient.bins]
        candidates = self.random.permutation(np.unique(donor.bins[improves]))[
            : 2 * INJECTED_BINS
        ]
        fullest = candidates[np.argsort(-donor.fills[candidates])][
            : self.random.integers(1, INJECTED_BINS + 1)
        ]
        is_injected = np.isin(donor.bins, fullest, kind="table")
        is_removed = np.zeros(len(recipient.fills), bool)
        is_removed[recipient.bins[is_injected]] = True
        bins = np.where(is_removed[recipient.bins], -1, recipient.bins)
        bins[is_injected] = len(recipient.fills) + np.searchsorted(
            np.sort(fullest), donor.bins[is_injected]
        )
        return self._best_fit(bins)

    def mutation(self, packing: Packing) -> Packing:
        """Remove random bins, favouring emptier ones, and repack their items."""
        scores = np.log(self.capacity - packing.fills + 2) * self.random.random(
            len(packing.fills)
        )
        is_removed = np.zeros(len(packing.fills), bool)
        is_removed[np.argsort(-scores)[:DISSOLVED_BINS]] = True
        return self._tight_fit(np.where(is_removed[packing.bins], -1, packing.bins))

    def _best_fit(self, bins: np.ndarray) -> Packing:
        """Pack unassigned items using best-fit decreasing."""
        is_assigned = bins >= 0
        residuals = self.capacity - np.bincount(
            bins[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        bins_by_residual = defaultdict(list)
        residual_bitset = 0
        num_bins = len(residuals)
        open_bins = np.flatnonzero((residuals > 0) & (residuals < self.capacity))
        for bin_id, residual in zip(open_bins.tolist(), residuals[open_bins].tolist()):
            bins_by_residual[residual].append(bin_id)
            residual_bitset |= 1 << residual
        assignments = []
        for length in self.lengths[~is_assigned].tolist():
            # Bit r is set if a bin has residual capacity r, so the lowest set bit at or above `length` is the best fit.
            if feasible := residual_bitset >> length:
                residual = (feasible & -feasible).bit_length() - 1
                bin_id = bins_by_residual[residual + length].pop()
                if not bins_by_residual[residual + length]:
                    residual_bitset ^= 1 << (residual + length)
            else:
                bin_id = num_bins
                residual = self.capacity - length
                num_bins = num_bins + 1
            bins_by_residual[residual].append(bin_id)
            residual_bitset |= 1 << residual
            assignments.append(bin_id)
        bins[~is_assigned] = assignments
        return Packing.of(bins, self.lengths)

    def _tight_fit(self, bins: np.ndarray) -> Packing:
        """Pack unassigned items into new bins, each seeded with a random pool's longest item and filled by subset sum."""
        items = np.flatnonzero(bins < 0)
        lengths, pending, pool = (
            self.lengths[items].tolist(),
            self.random.permutation(len(items)).tolist(),
            [],
        )
        assignments = [0] * len(items)
        bin_id = int(bins.max())
        while pending or pool:
            pool = sorted(
                pool
                + [
                    pending.pop()
                    for _ in range(min(SUBPROBLEM_ITEMS - len(pool), len(pending)))
                ]
            )
            bin_id += 1
            # Bit s of `sums[n]` is set if the longest item plus a subset of the next n items has total length s.
            sums = [1 << lengths[pool[0]]]
            capacity_mask = (2 << self.capacity) - 1
            while len(sums) < len(pool) and not sums[-1] >> self.capacity:
                sums.append(
                    (sums[-1] | sums[-1] << lengths[pool[len(sums)]]) & capacity_mask
                )
            fill = sums[-1].bit_length() - 1
            for i in reversed(range(len(sums))):
                if not i or not sums[i - 1] >> fill & 1:
                    fill -= lengths[pool[i]]
                    assignments[pool.pop(i)] = bin_id
        bins[items] = assignments
        return Packing.of(bins, self.lengths)


def _select_fittest(population: list[Packing], size: int) -> list[Packing]:
    """Return the lowest-cost packings, keeping only the latest for each cost to preserve diversity."""
    by_cost = {packing.cost: packing for packing in population}
    return [by_cost[cost] for cost in sorted(by_cost)[:size]]
