"""Hilbert curve indexing, in which consecutive indices always map to adjacent cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, at `bits` bits per axis (Skilling, 2004)."""
    if cells.shape[1] * bits > 63:
        raise ValueError("a key holds at most 63 bits")
    axes = cells.T.astype(np.int64, order="C")
    # From the coarsest level down, undo the reflections and rotations of the finer levels.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - level_bit))
            axes[0] ^= (low_mask * level_bit) | swap_mask
            axis ^= swap_mask
    # Interleaving the bits of the axes gives the index in Gray code; decode it to binary.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
