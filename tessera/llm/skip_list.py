"""Indexable skip lists over the lines of many texts, in shared arrays.

The nodes of a text's list are the borders between its lines. Every link
carries two widths, the lines and the code points it passes over, so that a
walk down the lanes to a border counted in lines also says where that border
lies in the text. The lowest lane links neighbouring borders; each lane above
holds every ``FANOUT``-th border of the one below, which bounds a walk by
``FANOUT`` steps a lane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tessera.llm.common import runs, sums

FANOUT = 4


@dataclass
class Lane:
    """Nodes of one lane, text after text."""

    first: np.ndarray  # text -> its first node
    nodes: np.ndarray  # text -> how many nodes it has
    lines: np.ndarray  # node -> lines up to the next node of its text (0 at the last)
    points: np.ndarray  # node -> code points up to there

    def express(self) -> Lane:
        """The lane above: every ``FANOUT``-th node, with the widths of the links between added up."""
        nodes = (self.nodes - 1) // FANOUT + 1
        first = np.cumsum(nodes) - nodes
        text = np.repeat(np.arange(len(nodes)), nodes)
        nth = np.arange(len(text)) - first[text]
        start = self.first[text] + nth * FANOUT
        stop = np.where(nth + 1 < nodes[text], start + FANOUT, start)  # the last node leads nowhere
        widths = (np.concatenate([[0], np.cumsum(w)]) for w in (self.lines, self.points))
        return Lane(first, nodes, *(w[stop] - w[start] for w in widths))


class LineLists:
    """One skip list per text of an Arrow string array (null: an empty text)."""

    def __init__(self, texts: pa.Array):
        self.lines, widths = _line_widths(texts)
        # A last node per text closes its lowest lane.
        closing = np.cumsum(self.lines)
        nodes = self.lines + 1
        lane = Lane(
            np.cumsum(nodes) - nodes, nodes, np.insert(np.ones(len(widths), np.int64), closing, 0), np.insert(widths, closing, 0)
        )
        self._lanes = [lane]
        while (self._lanes[-1].nodes > 1).any():
            self._lanes.append(self._lanes[-1].express())

    def code_points_before(self, line: np.ndarray) -> np.ndarray:
        """For each text, the code points before its line number ``line`` (at most its number of lines)."""
        at = np.zeros(len(line), np.int64)  # place in the lane
        passed, points = np.zeros((2, len(line)), np.int64)
        for lane in reversed(self._lanes):
            while True:
                node = lane.first + at
                ahead = (lane.lines[node] > 0) & (passed + lane.lines[node] <= line)
                if not ahead.any():
                    break
                passed += np.where(ahead, lane.lines[node], 0)
                points += np.where(ahead, lane.points[node], 0)
                at += ahead
            at *= FANOUT  # the same node one lane below
        return points


def _line_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text, and the code points of every line (its line feed included)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    stops = edges[1:] - edges[0]
    # A line ends after its line feed; the last one of a text ends with the text.
    ends = np.union1d(np.flatnonzero(raw == 0x0A) + 1, stops[runs(stops)[1] > 0])
    first_bytes = ((raw & 0xC0) != 0x80).astype(np.int64)
    return runs(np.searchsorted(ends, stops, "right"))[1], sums(first_bytes, ends)
