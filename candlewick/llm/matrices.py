"""Columns of arrays as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def padded_rows(column: pa.ChunkedArray) -> np.ndarray:
    """The arrays as rows of doubles; shorter ones end in zeros."""
    arrays = column.combine_chunks()
    lengths = np.diff(arrays.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=1))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = arrays.flatten().to_numpy()
    return out
