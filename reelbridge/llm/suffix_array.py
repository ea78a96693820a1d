"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

The first phase sorts suffixes into groups that share their longest Lyndon prefix; the second sorts within each group.
Both phases process groups sequentially, which numpy cannot vectorize for a single text. Texts are therefore sorted
in batches, with each step processing one group from every text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reelbridge.llm.arrays import ranges, find_runs


class _LyndonStep(NamedTuple):
    """One finalized group per text. Its members form chains: consecutive repeats of the Lyndon prefix."""

    starts: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    chain_exits: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes; a group's id is its start index in the suffix array."""

    def __init__(self, labels: np.ndarray):
        self._count = count = len(labels)
        sorted_labels, positions = np.divmod(
            np.sort(labels * count + np.arange(count)), count
        )
        self._group_of, self._size, self._listed_at, self._listed = np.zeros(
            (4, count), np.int64
        )
        self._ending_at = np.zeros(count + 1, np.int64)
        # Member lists are append-only; stale entries for suffixes that changed group are skipped on read.
        self._lists = np.empty(2 * count, np.int64)
        self._used = 0
        starts, sizes = find_runs(sorted_labels)
        self._open(starts, sizes, positions)

    def below(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end at the given indices, and their members in text order."""
        groups = self._ending_at[ends]
        list_lengths = self._listed[groups]
        entries = self._lists[ranges(self._listed_at[groups], list_lengths)]
        return groups, entries[self._group_of[entries] == groups.repeat(list_lengths)]

    def promote(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current group, one per priority in ascending order."""
        old_groups = self._group_of[suffixes]
        sort_keys = old_groups * self._count + priorities
        order = sort_keys.argsort(kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = find_runs(old_groups)
        source_groups = old_groups[run_starts]
        remaining_counts = self._size[source_groups] - moved_counts
        self._size[source_groups] = remaining_counts
        source_ends = source_groups + remaining_counts
        is_nonempty = remaining_counts > 0
        self._ending_at[source_ends[is_nonempty]] = source_groups[is_nonempty]
        run_starts, sizes = find_runs(sort_keys[order])
        self._open(
            ranges(source_ends, moved_counts)[run_starts], sizes, suffixes[order]
        )

    def _open(self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self._group_of[members] = groups.repeat(sizes)
        self._size[groups] = self._listed[groups] = sizes
        self._ending_at[groups + sizes] = groups
        self._listed_at[groups] = self._used + sizes.cumsum() - sizes
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def build_suffix_arrays(texts: Sequence[bytes]) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as offsets into the concatenated texts."""
    sizes = np.array([len(text) + 1 for text in texts])
    ends = sizes.cumsum()
    text_ids = np.arange(len(texts)).repeat(sizes)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    in_text = symbols > 0

    steps = list(
        _lyndon_groups(
            _SuffixGroups(text_ids * 257 + symbols), in_text, ends - sizes + 1, ends
        )
    )
    ranks = np.empty(len(symbols), np.int64)
    ranks[ends - 1] = ends - sizes
    for step in reversed(steps):
        _order_members(step, ranks)

    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    return (order - text_ids)[in_text[order]]


def _lyndon_groups(
    groups: _SuffixGroups, in_text: np.ndarray, min_starts: np.ndarray, ends: np.ndarray
) -> Iterator[_LyndonStep]:
    """Finalize groups in descending order, extending the prefixes of their members' previous smaller suffixes.

    Unprocessed suffixes are kept in a doubly linked list in text order. All finalized suffixes are greater, so a
    chain's left link points to its previous smaller suffix and its right link to its next smaller suffix.
    """
    left = np.arange(len(in_text)) - 1
    right = np.arange(len(in_text)) + 1
    while (is_active := ends > min_starts).any():
        ends = ends[is_active]
        min_starts = min_starts[is_active]
        starts, members = groups.below(ends)
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        chain_lengths = boundaries[1:] - boundaries[:-1]
        previous_smaller = predecessors[boundaries[:-1]]
        next_smaller = right[members[boundaries[1:] - 1]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        yield _LyndonStep(starts, ends - starts, members, chain_lengths, next_smaller)

        can_extend = in_text[previous_smaller]
        groups.promote(previous_smaller[can_extend], chain_lengths[can_extend])
        ends = starts


def _order_members(step: _LyndonStep, ranks: np.ndarray) -> None:
    """Rank each group's members by their prefix repeat count, then by the rank of the next smaller suffix."""
    repeats = (step.chain_lengths.cumsum() - 1).repeat(step.chain_lengths) - np.arange(
        len(step.members)
    )
    next_smaller_ranks = ranks[step.chain_exits].repeat(step.chain_lengths)
    sort_keys = (step.starts.repeat(step.sizes) + repeats) * len(
        ranks
    ) + next_smaller_ranks
    ranks[step.members[sort_keys.argsort(kind="stable")]] = ranges(
        step.starts, step.sizes
    )
