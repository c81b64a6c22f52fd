"""Prefix-free parsing and suffix sorting of the byte strings within a single task.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a window whose rolling
hash has a chosen value. A phrase spans from the start of one trigger to the end of the next, so identical text is
split the same way at any position. Strings are passed as a flat byte buffer, `data`, and their boundary offsets.
"""

from typing import NamedTuple

import numpy as np

from pricefeed.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    binary_array,
    eight_byte_windows,
    flatten_text_bytes,
    find_run_boundaries,
)

TRIGGER_BYTES = 8
TRIGGER_SPACING = 16


class Phrases(NamedTuple):
    """Each phrase's start and stop offsets, parent string index, and whether it has a trigger at both ends."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    is_whole: np.ndarray


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> Phrases:
    # A window's bytes form its base-256 Karp-Rabin fingerprint; the multiplication mixes them all into the high bits.
    is_trigger = eight_byte_windows(data) * GOLDEN_GAMMA >= np.uint64(
        2**64 - 2**64 // TRIGGER_SPACING
    )
    cross_boundary_starts = (offsets[1:, None] - np.arange(1, TRIGGER_BYTES)).ravel()
    is_trigger[cross_boundary_starts[cross_boundary_starts >= 0]] = False
    is_phrase_start = is_trigger.copy()
    is_phrase_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_phrase_start)
    string_indices = np.searchsorted(offsets, starts, "right") - 1
    next_starts = np.append(starts, len(data))[1:]
    string_ends = offsets[string_indices + 1]
    has_next = next_starts < string_ends
    return Phrases(
        starts,
        np.where(has_next, next_starts + TRIGGER_BYTES, string_ends),
        string_indices,
        has_next & is_trigger[starts],
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort `positions` by suffix. The order is only guaranteed for the first `depth` bytes of each suffix.

    No phrase suffix is a proper prefix of another, except at the end of a string. The dictionary's suffix array
    therefore orders positions whose phrase suffixes differ, and the parse's suffix array breaks ties.
    """
    phrases = parse_phrases(data, offsets)
    encoded = binary_array(
        data, phrases.starts, phrases.stops - phrases.starts
    ).dictionary_encode()
    dictionary, entry_offsets = flatten_text_bytes(encoded.dictionary)
    entry_starts = entry_offsets[encoded.indices.to_numpy()]

    suffix_lengths = _distances_to_end(entry_offsets)
    key_lengths = np.minimum(suffix_lengths, 7)
    prefix_keys = (
        eight_byte_windows(dictionary) & LOW_BYTE_MASKS[key_lengths]
    ).byteswap() | key_lengths.view(np.uint64)
    dictionary_ranks = _rank_suffixes(prefix_keys, suffix_lengths, 7, depth)

    suffix_lengths = _distances_to_end(find_run_boundaries(phrases.owners))
    parse_ranks = _rank_suffixes(
        dictionary_ranks[entry_starts], suffix_lengths, 1, depth
    )
    next_parse_ranks = np.where(suffix_lengths > 1, np.roll(parse_ranks, -1) + 1, 0)

    phrase_indices = np.searchsorted(phrases.starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_indices] + positions - phrases.starts[phrase_indices]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_indices])
    ]


def _distances_to_end(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _rank_suffixes(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling from sort `keys` for their first `prefix_length` symbols. Equal suffixes tie."""
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = find_run_boundaries(keys[order])
        previous_offsets = find_run_boundaries(ranks[tied])
        sizes = np.diff(group_offsets)
        ranks[tied] += np.repeat(group_offsets[:-1], sizes) - np.repeat(
            previous_offsets[:-1], np.diff(previous_offsets)
        )
        tied = tied[
            np.repeat(sizes > 1, sizes) & (suffix_lengths[tied] >= prefix_length)
        ]
        if prefix_length >= depth or not len(tied):
            return ranks
        keys = ranks[tied] << 32 | np.where(
            suffix_lengths[tied] > prefix_length,
            ranks.take(tied + prefix_length, mode="clip") + 1,
            0,
        )
        prefix_length *= 2
