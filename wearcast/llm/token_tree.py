"""A segment tree for incrementally updating a text's token count after edits.

Leaves are segments of whole pre-tokens, split only where a space, tab or line break follows a
non-whitespace character. Byte-level BPE never merges or looks across such a boundary, so a segment
encodes the same in isolation as in context. Nodes store sums of character and token counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])")

Segment = tuple[int, int]


@dataclass(frozen=True)
class Segmenter:
    """Splits text at the first boundary after every ``segment_chars`` and counts segment tokens."""

    count_tokens: Callable[[str], int]
    segment_chars: int

    def __call__(self, text: str) -> list[Segment]:
        """Return the character count and token count of each segment."""
        segments, start = [], 0
        while start < len(text):
            boundary = _BOUNDARY.search(text, start + self.segment_chars - 1)
            end = boundary.end() if boundary else len(text)
            segments.append((end - start, self.count_tokens(text[start:end])))
            start = end
        return segments


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


@dataclass
class TokenTree:
    """Array-backed tree: root at 1, children of n at 2n and 2n + 1, leaves in the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, segments: Sequence[Segment]) -> TokenTree:
        """Build a tree from ``segments``, padding unused leaves with zeros."""
        return cls(
            _build_sum_tree([n for n, _ in segments]),
            _build_sum_tree([n for _, n in segments]),
        )

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and its start offset."""
        offset = max(min(offset, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _replace_leaves(self, first: int, last: int, segments: list[Segment]) -> None:
        n_unused = last - first + 1 - len(segments)
        if n_unused < 0:
            leaves = list(zip(self.chars, self.tokens))
            spliced = [
                *leaves[len(leaves) // 2 : first],
                *segments,
                *leaves[last + 1 :],
            ]
            rebuilt = TokenTree.of([segment for segment in spliced if segment[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(
            segments + [(0, 0)] * n_unused, start=first
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2

    def edit(
        self, text: str, start: int, end: int, inserted: str, segmenter: Segmenter
    ) -> int:
        """Update the tree to reflect replacing ``text[start:end]`` with ``inserted``.

        The leaves containing the characters just before and after the edit are also re-encoded.
        Their outer boundaries stay valid because the characters on both sides are unchanged.
        Returns the number of characters re-encoded.
        """
        first, first_start = self._locate(start - 1)
        last, last_start = self._locate(end)
        region = (
            text[first_start:start]
            + inserted
            + text[end : last_start + self.chars[last]]
        )
        segments = segmenter(region)
        if len(segments) > 1 and segments[-1][0] < segmenter.segment_chars:
            # Merge a short last segment into the previous one so small insertions need no new leaf.
            segments[-2:] = [tuple(map(sum, zip(*segments[-2:])))]
        self._replace_leaves(first, last, segments)
        return len(region)
