"""Texts as fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text a worker cuts into windows at once, unless one text is longer.
BLOCK_BYTES = 1 << 20


def byte_windows(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled with zeros, and the first window of each text.

    Every text has at least one window.
    """
    encoded = [(t or "").encode() for t in texts]
    counts = [max(1, -(-len(t) // width)) for t in encoded]
    joined = b"".join(t.ljust(n * width, b"\0") for t, n in zip(encoded, counts))
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    return np.frombuffer(joined, np.uint8).reshape(-1, width), starts


def text_blocks(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column in order, in blocks of bounded size."""
    block, size = [], 0
    for text in column:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class Adam:
    """Adam steps over a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
