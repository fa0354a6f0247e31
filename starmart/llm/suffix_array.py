"""Suffix array construction by grouping, based on Baier, "Linear-time Suffix Sorting" (2016).

The Lyndon prefix of a suffix ends where the next smaller suffix starts. The first phase sorts the
suffixes into groups with equal Lyndon prefixes, and the second sorts within each group. The
algorithm needs neither recursion nor symbol renaming.
"""

from __future__ import annotations

import numpy as np

NULL_INDEX = -1


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes of `text`, in lexicographic order."""
    group_ids, previous_smaller, next_slot = _build_lyndon_groups(text)
    suffix_array = [len(text)] * (len(text) + 1)
    # Within a group, suffixes are ordered by their next smaller suffix. Those whose next smaller
    # suffix is `start` are found by following the `previous_smaller` pointers from `start - 1`.
    for start in suffix_array:
        suffix = start - 1
        while suffix != NULL_INDEX and (group := group_ids[suffix]) != NULL_INDEX:
            suffix_array[next_slot[group]] = suffix
            next_slot[group] += 1
            group_ids[suffix] = NULL_INDEX
            suffix = previous_smaller[suffix]
    return np.array(suffix_array[1:], np.int64)


def _build_lyndon_groups(text: bytes) -> tuple[list[int], list[int], dict[int, int]]:
    """Return each suffix's group ID and previous smaller suffix, and each group's first rank.

    Suffixes are initially grouped by first byte. The groups form a linked list that is traversed
    in descending order, and a group is final once visited. Its prefix then extends that of each
    member's previous smaller suffix, which therefore moves to a new group right after its old one.
    """
    group_ids = list(text)
    members: list[list[int]] = [[] for _ in range(256)]
    for suffix, byte in enumerate(text):
        members[byte].append(suffix)
    prev_group = list(range(-1, 255))
    next_group = list(range(1, 257))
    previous_smaller = [NULL_INDEX] * len(text)
    # The extra entry is a sentinel for NULL_INDEX that terminates pointer jumping.
    is_final = [False] * (len(text) + 1)
    first_rank, rank = {}, len(text) + 1

    def split_group(old_group: int, suffixes: list[int]) -> None:
        new_group = len(members)
        successor = next_group[old_group]
        members.append(suffixes)
        prev_group.append(old_group)
        next_group.append(successor)
        next_group[old_group] = prev_group[successor] = new_group
        for suffix in suffixes:
            group_ids[suffix] = new_group

    group = 255
    while group != NULL_INDEX:
        if current_members := [
            suffix for suffix in members[group] if group_ids[suffix] == group
        ]:
            first_rank[group] = rank = rank - len(current_members)
            child_counts: dict[int, int] = {}
            for suffix in current_members:
                parent = suffix - 1
                while is_final[parent]:
                    parent = previous_smaller[parent]
                previous_smaller[suffix], is_final[suffix] = parent, True
                if parent != NULL_INDEX:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
            splits: dict[tuple[int, int], list[int]] = {}
            for parent, count in child_counts.items():
                splits.setdefault((count, group_ids[parent]), []).append(parent)
            # Suffixes with more repeats of the prefix sort higher, as do groups split off earlier.
            for split_key in sorted(splits, reverse=True):
                split_group(split_key[1], splits[split_key])
        group = prev_group[group]
    return group_ids, previous_smaller, first_rank
