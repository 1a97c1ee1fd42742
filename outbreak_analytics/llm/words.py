"""Find and hash the words of a UTF-8 text; ASCII white space separates words."""

from __future__ import annotations

import numpy as np

from outbreak_analytics.llm.repeats import BYTE_CODES, Hashes

#: Space and the controls from tab to carriage return.
SEPARATES = np.zeros(256, bool)
SEPARATES[[0x20, *range(0x09, 0x0E)]] = True


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    inside = np.concatenate(([False], ~SEPARATES[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    data = np.frombuffer(text, np.uint8)
    return Hashes(BYTE_CODES[data]).spans(*word_edges(data))
