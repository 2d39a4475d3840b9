"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Find non-overlapping word sequences common to ``item`` and ``text``, longest first.

    Words are encoded as integers, and ``None`` never matches. Ties are broken by the earliest position
    in the item, then in the text. The search length is repeatedly halved down to ``min_length``,
    so long matches are marked before their many short substrings would be scanned.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(min(len(item), len(text)), min_length)
    while True:
        tiles.extend(
            _mark_tiles(
                item,
                text,
                list(_find_maximal_matches(item, text, search_length)),
                search_length,
            )
        )
        if (
            search_length == min_length
            or sum(word is not None for word in item) < min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(
    words: list[int | None], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``window_size`` unmarked words."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = 0
    run_length = 0
    for pos, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        outgoing = words[pos - window_size] if run_length >= window_size else 0
        window_hash = (
            window_hash * _BASE + word - outgoing * outgoing_weight
        ) % _MODULUS
        run_length = run_length + 1
        if run_length >= window_size:
            yield pos - window_size + 1, window_hash


def _find_maximal_matches(
    item: list[int | None], text: list[int | None], min_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``min_length`` words that cannot be extended in either direction."""

    def words_match(item_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and item[item_pos] is not None
            and item[item_pos] == text[text_pos]
        )

    item_starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(item, min_length):
        item_starts_by_hash[window_hash].append(start)
    for text_start, window_hash in _rolling_hashes(text, min_length):
        for item_start in item_starts_by_hash.get(window_hash, ()):
            if not words_match(item_start - 1, text_start - 1):
                match_length = 0
                while words_match(item_start + match_length, text_start + match_length):
                    match_length += 1
                if match_length >= min_length:
                    yield Tile(item_start, text_start, match_length)


def _mark_tiles(
    item: list[int | None], text: list[int | None], matches: list[Tile], min_length: int
) -> Iterator[Tile]:
    """Yield matches as tiles, marking their words as ``None`` in place.

    If a match overlaps an existing tile, its unmarked runs of at least ``min_length`` words are requeued.
    """
    queue = sorted((-match.length, match) for match in matches)
    while queue:
        _, match = heapq.heappop(queue)
        item_span, text_span = (
            slice(start, start + match.length)
            for start in (match.item_start, match.text_start)
        )
        unmarked = [
            None not in pair
            for pair in zip(item[item_span], text[text_span], strict=True)
        ]
        if all(unmarked):
            item[item_span] = text[text_span] = [None] * match.length
            yield match
            continue
        offset = 0
        for is_unmarked, run in groupby(unmarked):
            length = len(list(run))
            if is_unmarked and length >= min_length:
                heapq.heappush(
                    queue,
                    (
                        -length,
                        Tile(
                            match.item_start + offset, match.text_start + offset, length
                        ),
                    ),
                )
            offset += length
