"""Arrays of 64-bit values as compact binary cells, for shuffles of many small numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def squeeze(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, all lowest bytes first, so that high bytes nearly vanish."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unsqueeze(packed: bytes) -> np.ndarray:
    """The values that ``squeeze`` packed, as unsigned integers."""
    n = int.from_bytes(packed[:8], "little")
    if not n:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()
