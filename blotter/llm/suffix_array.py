"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes (Baier, CPM 2016).

Phase one processes groups in descending order. Each member's finalised prefix is appended to that of its
previous smaller suffix, and those suffixes' groups are split by the appended prefix. Phase two runs in
ascending order and sorts each group by the suffixes following its prefix, whose ranks are known by then.

Groups whose members are not adjacent in the text are independent. Consecutive independent groups are
processed as one vectorised batch, with the same result as processing them sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, find_runs


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    n_slots = len(text) + 1
    rank = np.zeros(n_slots, np.int32)
    order = np.zeros(n_slots, np.int32)
    for first_slot, members, sort_keys, successors in reversed(
        list(_LyndonGroups(text).descend())
    ):
        sorted_members = members[
            np.argsort(sort_keys * np.int64(n_slots) + rank[successors])
        ]
        order[first_slot : first_slot + len(sorted_members)] = sorted_members
        rank[sorted_members] = np.arange(first_slot, first_slot + len(sorted_members))
    return order[1:]


class _GroupBatch(NamedTuple):
    """A batch of finalised groups that fill the suffix array starting at ``first_slot``.

    Each member's suffix is one or more repetitions of its Lyndon prefix, followed by its successor's suffix.
    ``tiers`` holds the primary sort key (group id plus extra repetitions); the successor's rank breaks ties.
    """

    first_slot: int
    members: np.ndarray
    tiers: np.ndarray
    successors: np.ndarray


class _LyndonGroups:
    """Suffixes grouped by their current prefix. Each group is a range of slots, identified by its first slot.

    The empty suffix occupies slot 0 and acts as a sentinel at both ends of the text.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        indices = np.arange(n + 1, dtype=np.int32)
        self._order = np.append(n, np.argsort(text, kind="stable")).astype(np.int32)
        self._slot = np.empty_like(indices)
        self._slot[self._order] = indices
        self._group = np.append(
            (lengths_to_offsets(np.bincount(text)) + 1)[text], 0
        ).astype(np.int32)
        self._size = np.bincount(self._group, minlength=n + 1).astype(np.int32)
        # Doubly linked list of unprocessed suffixes in text order. The backward link is the previous-smaller pointer.
        self._previous = np.roll(indices, 1)
        self._next = np.roll(indices, -1)
        self._reach = 2 * math.isqrt(n) + 1

    def descend(self) -> Iterator[_GroupBatch]:
        end = len(self._order)
        while end > 1:
            start = self._wave_start(end)
            yield self._finish(start, end)
            end = start

    def _wave_start(self, end: int) -> int:
        """Return the first slot of the next batch: the highest groups below ``end``, no two adjacent in the text."""
        min_slot = max(end - self._reach, 1)
        members = self._order[min_slot:end]
        groups = self._group.take(members)
        prev_groups = self._group.take(self._previous.take(members))
        deferred_group = np.minimum(groups, prev_groups).max(
            where=groups != prev_groups, initial=self._group[self._order[min_slot - 1]]
        )
        return int(min(deferred_group + self._size[deferred_group], groups[-1]))

    def _finish(self, start: int, end: int) -> _GroupBatch:
        """Finalise the groups in ``[start, end)``, appending their prefixes to their previous smaller suffixes."""
        members = np.sort(self._order[start:end])
        next_suffixes = self._next.take(members)
        # Members that are consecutive in the text repeat the same prefix, so append them as a single run.
        run_tails = np.append(next_suffixes[:-1] != members[1:], True).nonzero()[0]
        run_heads = np.append(0, run_tails[:-1] + 1)
        lengths = run_tails - run_heads + 1
        sort_keys = self._group.take(members) + (
            run_tails.repeat(lengths) - np.arange(len(members))
        ).astype(np.int32)
        parents = self._previous.take(members[run_heads]).astype(np.intp)
        successors = next_suffixes[run_tails]
        self._next[parents] = successors
        self._previous.put(successors, parents)
        self._split(parents, sort_keys[run_heads])
        return _GroupBatch(start, members, sort_keys, successors.repeat(lengths))

    def _split(self, parents: np.ndarray, child_keys: np.ndarray) -> None:
        """Move ``parents`` into new groups at the end of their current groups, ordered by ``child_keys``."""
        keys = self._group[parents] * np.int64(len(self._order)) + child_keys
        sort_order = keys.argsort()
        parents = parents[sort_order]
        keys = keys[sort_order]
        groups = self._group[parents].astype(np.intp)
        starts, counts = find_runs(groups)
        self._size[groups[starts]] -= counts
        split_points = groups + self._size[groups]
        sources = self._slot[parents].astype(np.intp)
        targets = split_points + np.arange(len(parents)) - starts.repeat(counts)

        self._order[sources] = -1
        target_suffixes = self._order[targets]
        displaced = target_suffixes[target_suffixes >= 0]
        free_slots = sources[sources < split_points]
        self._order[free_slots], self._order[targets] = displaced, parents
        self._slot[displaced], self._slot[parents] = free_slots, targets

        starts, counts = find_runs(keys)
        self._size[targets[starts]] = counts
        self._group[parents] = targets[starts].repeat(counts)
