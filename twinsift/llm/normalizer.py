"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from twinsift.llm.windows import expand_ranges

SPACE_MARK = "▁".encode()
SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array trie over bytes, followed by the replacement strings."""

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields: its incoming byte label, its end-of-rule flag and its child offset.
        self.labels = units & 0x800000FF
        self.ends_rule = units >> 8 & 1 == 1
        self.children = np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF
        self.replacements = compiled_map[4 + trie_size :]

    def longest_rules(self, data: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for the longest rule at each matching offset. The traversal is vectorised."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        lengths = np.zeros(len(data), np.int64)
        leaves = np.zeros(len(data), np.int64)
        padded, depth = np.append(data, np.uint8(0)), 0
        while len(starts):
            next_bytes = padded[starts + depth]
            nodes = self.children[nodes] ^ next_bytes
            is_match = (self.labels[nodes] == next_bytes) & (next_bytes != 0)
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_terminal = self.ends_rule[nodes]
            lengths[starts[is_terminal]], leaves[starts[is_terminal]] = (
                depth,
                self.children[nodes[is_terminal]],
            )
        for start in np.flatnonzero(lengths).tolist():
            offset = self.values[leaves[start]]
            yield start, start + int(lengths[start]), self.replacements[
                offset : self.replacements.index(0, offset)
            ]


class Normalizer:
    """Applies longest-prefix rewrites, then the model's whitespace rules. ``protected`` symbols are never rewritten."""

    def __init__(
        self,
        compiled_map: bytes,
        protected: Sequence[bytes],
        add_leading_space: bool,
        squeeze_spaces: bool,
    ):
        self.rules = CharacterMap(compiled_map) if compiled_map else None
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self.protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )
        self.add_leading_space = add_leading_space
        self.squeeze_spaces = squeeze_spaces

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset in ``text`` of each output byte, plus the end offset.

        The result uses plain spaces in place of the model's space markers. Invalid UTF-8 bytes become U+FFFD.
        """
        rewrites = self._rewrites(text)
        needs_leading_space = self.add_leading_space and text
        text, source_offsets = _apply_rewrites(
            text, np.arange(len(text) + 1, dtype=np.int32), rewrites
        )
        if self.squeeze_spaces:
            text, source_offsets = _collapse_spaces(text, source_offsets)
        marker_rewrites = {
            match.start(): (match.end(), b" ")
            for match in re.finditer(SPACE_MARK, text)
        }
        text, source_offsets = _apply_rewrites(text, source_offsets, marker_rewrites)
        if needs_leading_space:
            # Align the added space with any text deleted before the first character.
            first_offset = min(
                [
                    source_offsets[0],
                    *[
                        start
                        for start, (_, replacement) in rewrites.items()
                        if not replacement
                    ],
                ]
            )
            text, source_offsets = b" " + text, np.concatenate(
                [[first_offset], source_offsets], dtype=np.int32
            )
        if self.squeeze_spaces:
            text = text.rstrip(b" ")
        return text, source_offsets[: len(text) + 1]

    def _rewrites(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map the start offset of each candidate rewrite to its end offset and replacement."""
        rewrites = {
            offset: (offset + 1, "�".encode()) for offset in _find_malformed_bytes(text)
        }
        if self.rules:
            rewrites |= {
                start: (end, replacement)
                for start, end, replacement in self.rules.longest_rules(
                    np.frombuffer(text, np.uint8)
                )
            }
        if self.protected:
            rewrites |= {
                match.start(): (match.end(1), match[1])
                for match in self.protected.finditer(text)
            }
        return rewrites


def _find_malformed_bytes(text: bytes) -> list[int]:
    try:
        text.decode()
    except UnicodeDecodeError:
        masked = text.decode(errors="surrogateescape").encode(errors="replace")
        return np.flatnonzero(
            np.frombuffer(masked, np.uint8) != np.frombuffer(text, np.uint8)
        ).tolist()
    return []


def _apply_rewrites(
    text: bytes, source_offsets: np.ndarray, rewrites: dict[int, tuple[int, bytes]]
) -> tuple[bytes, np.ndarray]:
    """Apply the rewrites from left to right. Every byte of a replacement maps to the start of the replaced span."""
    if not rewrites:
        return text, source_offsets
    segments, starts, cursor = [], [], 0
    for start, (end, replacement) in sorted(rewrites.items()):
        if start >= cursor:
            segments += [text[cursor:start], replacement]
            starts += [cursor, start]
            cursor = end
    sizes = np.array([*map(len, segments), len(text) - cursor + 1])
    starts = np.array([*starts, cursor])
    is_replacement = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    input_idx = np.where(
        is_replacement, np.repeat(starts, sizes), expand_ranges(starts, sizes)
    )
    return b"".join(segments) + text[cursor:], source_offsets[input_idx]


def _collapse_spaces(
    text: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (data[1:] != SPACE) | (data[:-1] != SPACE)
    return data[1:][keep_mask].tobytes(), source_offsets[np.append(keep_mask, True)]
