"""Apply a SentencePiece model's normalization rules, tracking the source offset of each output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import find_runs

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")
_MARKED_WIDTHS = bytes(len(SPACE_MARK) if byte == _SPACE else 1 for byte in range(256))


class CharacterMap:
    """A model's compiled replacement rules: a double-array trie over UTF-8 bytes, followed by replacement strings.

    ``protected`` strings (the model's user-defined pieces) take precedence over the rules and are left unchanged.
    """

    def __init__(self, charsmap: bytes, protected: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._replacements = charsmap[trie_end:]
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )

    def rewrite(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Replace the longest match at each position. Return the text and the source offset of each byte."""
        parts, source_offsets, cursor = [], [], 0
        for start, (end, replacement) in sorted(dict(self._matches(source)).items()):
            if start >= cursor:
                parts += [source[cursor:start], replacement]
                source_offsets += [
                    np.arange(cursor, start),
                    np.full(len(replacement), start),
                ]
                cursor = end
        source_offsets.append(np.arange(cursor, len(source)))
        return b"".join([*parts, source[cursor:]]), np.concatenate(
            source_offsets, dtype=np.int32
        )

    def _matches(self, source: bytes) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Yield ``(start, (end, replacement))`` for every match. The last match at a given start takes precedence."""
        if len(self._labels):
            yield from self._walk_trie(np.frombuffer(source, np.uint8))
        if self._protected:
            yield from (
                (match.start(), (match.end(1), match[1]))
                for match in self._protected.finditer(source)
            )

    def _walk_trie(self, text: np.ndarray) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Traverse the trie from all character positions at once, advancing one byte per iteration."""
        starts = np.flatnonzero((text & 0xC0) != 0x80)
        children = np.full(len(starts), self._children[0])
        length = 0
        while len(starts):
            byte = text[starts + length]
            nodes = children ^ byte
            has_transition = (self._labels[nodes] == byte) & (byte > 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            length = length + 1
            children = self._children[nodes]
            is_terminal = self._ends_rule[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(),
                self._values[children[is_terminal]].tolist(),
            ):
                yield start, (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            has_next_byte = starts + length < len(text)
            starts = starts[has_next_byte]
            children = children[has_next_byte]


@dataclass(frozen=True)
class Normalizer:
    character_map: CharacterMap
    add_leading_space: bool
    squash_spaces: bool
    mark_spaces: bool

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the offset in ``source`` of each output byte, plus an end offset."""
        text, source_offsets = self.character_map.rewrite(source)
        if self.squash_spaces:
            text, source_offsets = _collapse_spaces(text, source_offsets)
        source_offsets = np.append(source_offsets, np.int32(len(source)))
        if self.add_leading_space and source:
            text = b" " + text
            source_offsets = np.append(source_offsets[0], source_offsets)
        space = SPACE_MARK if self.mark_spaces else b" "
        if self.mark_spaces:
            source_offsets = source_offsets.repeat(
                np.frombuffer((text + b".").translate(_MARKED_WIDTHS), np.uint8)
            )
            text = text.replace(b" ", space)

        end = len(text)
        while self.squash_spaces and text.endswith(space, 0, end):
            end -= len(space)
        return text[:end], source_offsets[: end + 1]


def _collapse_spaces(
    text: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse each remaining run to the spaces produced by its first source character."""
    values = np.frombuffer(text, np.uint8)
    is_space = values == _SPACE
    run_start = np.repeat(*find_runs(is_space))
    keep_mask = ~is_space | (
        (run_start > 0) & (source_offsets == source_offsets[run_start])
    )
    return values[keep_mask].tobytes(), source_offsets[keep_mask]
