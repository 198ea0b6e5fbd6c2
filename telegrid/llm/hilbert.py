"""Positions along a Hilbert curve in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place on the curve of every row of cells, as bytes that sort alike.

    Each cell is a whole number below 2**bits.  Neighbours on the curve share
    a side of their cells, so runs of it are compact.  From the highest bit
    down, what the curve does inside a cell is undone, by flipping or swapping
    the lower bits of one dimension with those of the first (Skilling,
    "Programming the Hilbert curve", 2004).
    """
    x = [column.copy() for column in cells.astype(np.uint32).T]
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for i, column in enumerate(x):
            high = (column >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(high, np.uint32(0), (x[0] ^ column) & lower)
            x[0] ^= np.where(high, lower, swap)
            if i:
                x[i] ^= swap
    for before, column in zip(x, x[1:]):
        column ^= before
    turn = np.zeros(len(cells), np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    levels = [((column ^ turn) >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1) for column in x]
    return [row.tobytes() for row in np.packbits(np.stack(levels, axis=1).astype(np.uint8), axis=1)]
