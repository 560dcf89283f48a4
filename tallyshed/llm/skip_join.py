"""Set similarity join within a single tile, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). *Index-level skipping* splits each shingle's posting list into blocks by set size, sorted by
the shingle's position in the set. Once a position leaves too few shingles to reach the threshold,
so do all later ones, and the rest of the block is skipped. *Answer-level skipping* computes full
overlaps only for an anchor set, and derives those of similar sets from the shingles that differ.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyshed.llm.batches import Ragged, concat_ranges, find_run_starts

# Limits the size of the shingle-by-candidate matrix. Any further similar sets get their own anchors.
FOLLOWERS_PER_ANCHOR = 64

RESULT_SCHEMA = "set_id bigint, root bigint, links bigint"


def min_required_overlap(size, other_size, threshold_pct: int):
    """Return the minimum overlap for sets of these sizes to reach the Jaccard threshold."""
    return -(-threshold_pct * (size + other_size) // (100 + threshold_pct))


class BlockIndex:
    """Inverted index over postings of (set, shingle, set size, shingle position)."""

    def __init__(self, postings: np.ndarray, threshold_pct: int):
        self._percent = threshold_pct
        self._radix = postings[:, 2].max() + 1
        sets, shingles, sizes, positions = postings[np.lexsort(postings.T[:0:-1])].T
        self._sets = sets
        self._starts = find_run_starts(shingles, sizes)
        self._blocks = (shingles * self._radix + sizes)[self._starts]
        block_of_entry = (
            np.searchsorted(self._starts, np.arange(len(sets)), "right") - 1
        )
        self._entries = block_of_entry * self._radix + positions

    def probe(self, postings: np.ndarray) -> np.ndarray:
        """Return candidate sets, no larger than the probe, that pass the size and position filters."""
        _, shingles, sizes, positions = postings.T
        threshold_pct = self._percent
        base_keys = shingles * self._radix
        min_sizes = -(-threshold_pct * sizes // 100)
        max_sizes = np.minimum(
            sizes, (sizes - positions) * (100 + threshold_pct) // threshold_pct - sizes
        )
        first = np.searchsorted(self._blocks, base_keys + min_sizes)
        counts = np.maximum(
            np.searchsorted(self._blocks, base_keys + max_sizes, "right") - first, 0
        )

        visited = concat_ranges(first, counts)
        other_sizes = self._blocks[visited] % self._radix
        max_positions = other_sizes - min_required_overlap(
            np.repeat(sizes, counts), other_sizes, threshold_pct
        )
        cutoffs = np.full(len(self._blocks), -1)
        np.maximum.at(cutoffs, visited, max_positions)
        blocks = np.flatnonzero(cutoffs >= 0)
        ends = np.searchsorted(
            self._entries, blocks * self._radix + cutoffs[blocks], "right"
        )
        return np.unique(
            self._sets[concat_ranges(self._starts[blocks], ends - self._starts[blocks])]
        )


class Tile:
    """Sets sorted by size, each with its shared shingles and the subset indexed in this tile."""

    def __init__(self, table: pa.Table, threshold_pct: int):
        shared = Ragged.from_arrow(table["shared"])
        posted = Ragged.from_arrow(table["posted"])
        distinct, codes = np.unique(shared.values, return_inverse=True)
        self._percent = threshold_pct
        self._sizes = table["size"].to_numpy()
        self._sets = Ragged(codes, shared.bounds)
        self._row_of = np.zeros(len(distinct), np.int32)

        set_indices = posted.owners
        offsets = shared.bounds[set_indices] + posted.values
        self._is_posted = Ragged(np.zeros(len(codes), bool), shared.bounds)
        self._is_posted.values[offsets] = True
        # Shingles unique to a set sort before its shared ones.
        positions = (self._sizes - shared.lengths)[set_indices] + posted.values
        postings = np.stack(
            [set_indices, codes[offsets], self._sizes[set_indices], positions], axis=1
        )
        self._postings = Ragged(postings, posted.bounds)
        self._index = BlockIndex(postings, threshold_pct)

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with its earlier matches whose first common shingle is indexed here."""
        pending = np.ones(len(self._sets), bool)
        lengths = self._sets.lengths
        for anchor in range(len(self._sets) - 1, 0, -1):
            if not pending[anchor]:
                continue
            group = np.array([anchor])
            candidates, incidence, rows = self._compare(group)
            overlaps = incidence[rows[0]].sum(axis=0)
            differences = lengths[anchor] + lengths[candidates] - 2 * overlaps
            similar = np.flatnonzero(
                pending[candidates] & (2 * differences <= lengths[candidates])
            )
            followers = candidates[
                similar[np.argsort(differences[similar])[:FOLLOWERS_PER_ANCHOR]]
            ]
            # Set 0 has no earlier sets to match, so it alone does not justify a second probe.
            if followers.any():
                group = np.append(group, followers)
                candidates, incidence, rows = self._compare(group)
                overlaps = incidence[rows[0]].sum(axis=0)
            pending[group] = False

            in_anchor = np.bincount(rows[0], minlength=len(incidence))
            for i, member in enumerate(group):
                delta = np.bincount(rows[i], minlength=len(incidence)) - in_anchor
                member_overlaps = (
                    overlaps
                    + incidence[delta > 0].sum(axis=0)
                    - incidence[delta < 0].sum(axis=0)
                )
                required = min_required_overlap(
                    self._sizes[member], self._sizes[candidates], self._percent
                )
                is_match = (member_overlaps >= required) & (candidates < member)
                if is_match.any():
                    is_posted = self._is_posted[member]
                    prefix = rows[i][: np.flatnonzero(is_posted)[-1] + 1]
                    common = incidence[prefix]
                    belongs_to_tile = (
                        common.any(axis=0) & is_posted[common.argmax(axis=0)]
                    )
                    yield member, candidates[is_match & belongs_to_tile]

    def _compare(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return a group's candidates, the shingle-by-candidate matrix and each member's rows."""
        candidates = self._index.probe(self._postings.take(group).values)
        candidates = candidates[candidates < group[0]]
        group_sets = self._sets.take(group)
        candidate_sets = self._sets.take(candidates)
        shingles, rows = np.unique(group_sets.values, return_inverse=True)
        # Row 0 is a catch-all for shingles that occur in no group member.
        self._row_of[shingles] = np.arange(1, len(shingles) + 1)
        incidence = np.zeros((len(shingles) + 1, len(candidates)), bool)
        incidence[self._row_of[candidate_sets.values], candidate_sets.owners] = True
        self._row_of[shingles] = 0
        return candidates, incidence, Ragged(rows + 1, group_sets.bounds)


def join_tile(table: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each matched set's component `root` in this tile and matching document count (`links`).

    A tile that pairs two slices skips matches within either slice, which that slice's own tile
    handles. No tile counts matches within a core.
    """
    table = table.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, weights, slices = (
        table[name].to_numpy() for name in ("set_id", "weight", "slice")
    )
    is_cross_slice = table["low"][0] != table["high"][0]
    cores = table["core"].fill_null(0).to_numpy()
    has_no_core = table["core"].is_null().to_numpy()
    roots = np.arange(len(table))
    links = np.zeros(len(table), np.int64)
    for member, matches in Tile(table, threshold_pct).links():
        if is_cross_slice:
            matches = matches[slices[matches] != slices[member]]
        if not has_no_core[member]:
            matches = matches[has_no_core[matches] | (cores[matches] != cores[member])]
        links[member] += weights[matches].sum()
        links[matches] += weights[member]
        should_merge = np.zeros(len(table), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[member]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"set_id": ids, "root": min_ids[roots], "links": links}).filter(
        links > 0
    )
