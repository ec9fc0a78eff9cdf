"""Vectorised 64-bit hashes of words and byte ranges."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def scrambled(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix of unsigned integers (the splitmix finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of ``byte * base**offset`` before each offset, from which :func:`span_hashes` gets any range's hash."""
    up, _ = _powers_of(len(data) + 1)
    return np.concatenate([np.zeros(1, _U), np.cumsum((data + _U(1)) * up[:len(data)], dtype=_U)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range; equal bytes have equal hashes wherever they stand."""
    _, down = _powers_of(len(sums))
    return scrambled((sums[ends] - sums[starts]) * down[starts])
