"""A keyed permutation of the integers below an arbitrary bound.

Implements the generalised Feistel network with cycle walking from Black and Rogaway, "Ciphers with Arbitrary Finite
Domains" (2002), using keyed BLAKE2b as the round function.
"""

from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

_ROUNDS = 10


class KeyedPermutation:
    """A pseudorandom permutation of ``range(size)``. Each ``tweak`` selects an independent one under the same key."""

    def __init__(self, key: bytes, size: int, tweak: str = ""):
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._keyed = blake2b(f"{size}|{tweak}|".encode(), key=blake2b(key).digest())

    def encrypt(self, value: int) -> int:
        """Return the position of ``value`` in the permutation."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, position: int) -> int:
        """Return the value at ``position`` in the permutation."""
        while True:
            left, right = divmod(position, self._side)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % self._side, left
            if (position := left * self._side + right) < self._size:
                return position

    def neighbours(self, value: int, step: int) -> Iterator[int]:
        """Yield all values in cyclic permuted order from ``value``, forwards (1) or backwards (-1), ``value`` last.

        Mapping each member of a subset to the next member is a permutation of that subset without fixed points.
        """
        position = self.encrypt(value)
        for distance in range(1, self._size + 1):
            yield self.decrypt((position + step * distance) % self._size)

    def _scramble(self, round_index: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d|%d" % (round_index, half_block))
        return int.from_bytes(hasher.digest())
