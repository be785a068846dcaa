"""Patience diff over sequences of line hashes."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple


class Block(NamedTuple):
    """Lines ``[start, stop)`` of the later sequence, found at index ``source`` in the earlier."""

    start: int
    stop: int
    source: int


class Alignment:
    """Aligns ranges of a ``later`` sequence against an entire ``earlier`` sequence."""

    def __init__(self, later: Sequence[int], earlier: Sequence[int]):
        self._later, self._earlier = later, earlier
        self._earlier_places = defaultdict(list)
        for pos, line in enumerate(earlier):
            self._earlier_places[line].append(pos)

    def common_blocks(self, start: int, stop: int) -> list[Block]:
        """Return matching blocks in order, each extended as far as possible within the range."""
        blocks = []
        for later_pos, earlier_pos in self.matches(start, stop):
            last = blocks[-1] if blocks else None
            if (
                last
                and later_pos < last.stop
                and later_pos - earlier_pos == last.start - last.source
            ):
                continue
            n_before = self._run(
                later_pos - 1,
                earlier_pos - 1,
                min(later_pos - start, earlier_pos),
                step=-1,
            )
            n_after = self._run(
                later_pos,
                earlier_pos,
                min(stop - later_pos, len(self._earlier) - earlier_pos),
                step=1,
            )
            blocks.append(
                Block(later_pos - n_before, later_pos + n_after, earlier_pos - n_before)
            )
        return blocks

    def matches(self, start: int, stop: int) -> list[tuple[int, int]]:
        """Return index pairs of matching lines, increasing in both sequences.

        Lines that are unique on both sides are matched as far as their order allows. The gaps
        between them are aligned in the same way, since more lines are unique within a gap.
        """
        matched_pairs = []
        gaps = [(start, stop, 0, len(self._earlier))]
        while gaps:
            later_lo, later_hi, earlier_lo, earlier_hi = gaps.pop()
            anchors = _longest_increasing_subsequence(
                self._rarest_pairs(later_lo, later_hi, earlier_lo, earlier_hi)
            )
            matched_pairs += anchors
            for later_pos, earlier_pos in (
                [*anchors, (later_hi, earlier_hi)] if anchors else ()
            ):
                if later_lo < later_pos and earlier_lo < earlier_pos:
                    gaps.append((later_lo, later_pos, earlier_lo, earlier_pos))
                later_lo = later_pos + 1
                earlier_lo = earlier_pos + 1
        return sorted(matched_pairs)

    def _rarest_pairs(
        self, later_lo: int, later_hi: int, earlier_lo: int, earlier_hi: int
    ) -> list[tuple[int, int]]:
        """Return index pairs of the unique common lines.

        If none are unique, pair the least frequent common lines in order of occurrence.
        """
        positions_by_line = defaultdict(list)
        for pos in range(later_lo, later_hi):
            if self._later[pos] in self._earlier_places:
                positions_by_line[self._later[pos]].append(pos)
        pairs_by_frequency = defaultdict(list)
        for line, later_positions in positions_by_line.items():
            earlier_positions = self._earlier_places[line]
            lo = bisect_left(earlier_positions, earlier_lo)
            hi = bisect_left(earlier_positions, earlier_hi)
            if lo < hi:
                paired_positions = earlier_positions[
                    lo : min(hi, lo + len(later_positions))
                ]
                pairs_by_frequency[max(len(later_positions), hi - lo)] += zip(
                    later_positions, paired_positions
                )
        return (
            sorted(pairs_by_frequency[min(pairs_by_frequency)])
            if pairs_by_frequency
            else []
        )

    def _run(self, later_pos: int, earlier_pos: int, max_length: int, step: int) -> int:
        """Count consecutive matching lines from the two positions, in the direction of ``step``."""
        length = 0
        while (
            length < max_length and self._later[later_pos] == self._earlier[earlier_pos]
        ):
            later_pos = later_pos + step
            earlier_pos = earlier_pos + step
            length = length + 1
        return length


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    top_values, top_indices, predecessors = [], [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(top_values, value)
        predecessors.append(top_indices[pile - 1] if pile else None)
        top_values[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = top_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
