"""Token ids of text pieces, worked out once per piece and worker.

Natural text repeats its words, and sub-word tokenizers treat words independently, so a text's
ids are the joined ids of its pieces. Ids are kept as little-endian 32-bit integers, which join
as bytes without a Python object per token.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

ID_BYTES = 4
#: Starts at the mark, so that a search only stops at marks.
_CLUSTERED = re.compile(r"[.,](?<=[\W_][.,])")


def part_marks(text: str, separator: str) -> str:
    """``text`` with ``separator`` before each comma and full stop, where all follow a letter or
    digit; otherwise unchanged. Tokenizers split there anyway, and bare words repeat more often."""
    if _CLUSTERED.search(text):
        return text
    return text.replace(",", separator + ",").replace(".", separator + ".")


def pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class PieceIds:
    """Maps pieces to ids through ``encode``.

    Known pieces are in two generations. When the younger one holds half of ``most_chars``, it
    becomes the older one, whose pieces are forgotten unless they have come up again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most_chars: int = 5_000_000) -> None:
        self._encode, self._most_chars = encode, most_chars
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._chars = 0

    def learn(self, pieces: set[str]) -> None:
        """Have the ids of all ``pieces`` ready until the next call."""
        if 2 * self._chars > self._most_chars:
            self._known, self._older, self._chars = {}, self._known, 0
        missing = pieces.difference(self._known)
        again = {piece: self._older[piece] for piece in missing if piece in self._older}
        self._known.update(again)
        if new := list(missing.difference(again)):
            self._known.update(zip(new, self._encode(new), strict=True))
        self._chars += sum(map(len, missing))

    def join(self, pieces: list[str]) -> bytes:
        """The ids of ``pieces``, one after the other."""
        try:
            return b"".join(map(self._known.__getitem__, pieces))
        except KeyError:
            self.learn(set(pieces))
        return b"".join(map(self._known.__getitem__, pieces))
