"""Byte-pair encoding with word ends, and its decoding.

A word starts as a list of single-byte symbols, the last one marked as a word end. The known
pairs of neighbours wait in a priority queue by merge rank, leftmost first. Each step takes the
best pair, joins it in a doubly linked list of symbols and queues the two pairs this creates;
entries whose symbols have changed meanwhile are stale and skipped. Words of a few symbols are merged in
the same order without a queue: looking through all their pairs is faster. Decoding joins the
vocabulary's strings with single spaces, as the tokenizer file names no decoder.

Null and empty texts have no tokens and decode to the empty string. Repeated rows give repeated
rows; other columns pass through, except that the new ones replace any of the same name.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.llm.pieces import ID_BYTES, PieceIds, pack_ids, part_marks

# White space by the Unicode property; str.split() alone also splits at the separators 1C to 1F.
_SPACES = re.compile(r"[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")

#: Longest word, in bytes, whose pairs are looked through for each merge.
_SHORT = 48
#: A merge is its rank, shifted, plus the id it makes, so that merges sort by rank.
_RANK_BITS, _ID = 32, (1 << 32) - 1
_NO_MERGE = 1 << 62


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable in Latin-1."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """A tokenizer read from the JSON text of its file."""

    def __init__(self, spec: str) -> None:
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        suffix = model.get("end_of_word_suffix")
        steps = (tokenizer.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if model["type"] != "BPE" or not suffix or not steps or steps[0]["type"] != "Split":
            raise ValueError("expected a BPE tokenizer with word ends and a split pattern")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.strings = [""] * (1 + max(*vocab.values(), *special.values()))
        for string, i in (vocab | special).items():
            self.strings[i] = string
        self._words = regex.compile(steps[0]["pattern"]["Regex"])
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._special_ids = {s: pack_ids([i]) for s, i in special.items()}
        symbols = _byte_symbols()
        self._inner = [vocab[s] for s in symbols]
        self._last = [vocab[s + suffix] for s in symbols]
        self._merges = {
            (vocab[a], vocab[b]): rank << _RANK_BITS | vocab[a + b] for rank, (a, b) in enumerate(model["merges"])
        }
        self._pieces = PieceIds(lambda pieces: [self._encode_piece(p) for p in pieces])

    def merge_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self._inner[b] for b in word[:-1]] + [self._last[word[-1]]]
        return self._merge_short(ids) if len(ids) <= _SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        merge = self._merges.get
        merges = [merge(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while merges and (best := min(merges)) != _NO_MERGE:
            left = merges.index(best)
            ids[left] = best & _ID
            del ids[left + 1], merges[left]
            if left < len(merges):
                merges[left] = merge((ids[left], ids[left + 1]), _NO_MERGE)
            if left:
                merges[left - 1] = merge((ids[left - 1], ids[left]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        merge = self._merges.get
        queue = [(known, left, pair) for left, pair in enumerate(zip(ids, ids[1:])) if (known := merge(pair))]
        heapq.heapify(queue)
        while queue:
            known, left, pair = heapq.heappop(queue)
            merged = known & _ID
            right = after[left]
            if right < 0 or (ids[left], ids[right]) != pair:
                continue  # stale: one of the two symbols has been merged since
            ids[left], ids[right] = merged, -1
            following, preceding = after[right], before[left]
            after[left] = following
            if following >= 0:
                before[following] = left
                pair = (merged, ids[following])
                if known := merge(pair):
                    heapq.heappush(queue, (known, left, pair))
            if preceding >= 0:
                pair = (ids[preceding], merged)
                if known := merge(pair):
                    heapq.heappush(queue, (known, preceding, pair))
        return [i for i in ids if i >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        return pack_ids([i for word in self._words.findall(piece) for i in self.merge_word(word.encode())])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self._special is None or "<" not in text:
            return self._encode_plain(text)
        return b"".join(
            self._special_ids.get(part) or self._encode_plain(part) for part in self._special.split(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing goes character by character, so a final capital sigma is no special case.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        text = part_marks(text, " ")
        return self._pieces.join(_SPACES.split(text) if _SEPARATORS.search(text) else text.split())


@functools.lru_cache(maxsize=2)
def _load(spec: str) -> WordBpe:
    return WordBpe(spec)


@functools.lru_cache(maxsize=2)
def _strings(spec: str) -> pa.Array:
    return pa.array(_load(spec).strings)


def read_spec(path: str) -> str:
    """The JSON text of a tokenizer file, read once on the driver and shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``, an array of the whole text's token ids."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        tokenizer = _load(spec.value)
        packed = [tokenizer.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        values = np.frombuffer(b"".join(packed), dtype="<i4")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return docs.withColumn(ids, to_ids(F.col(text)))


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded``: the vocabulary strings of ``ids``, special ones included."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    @F.arrow_udf("string")
    def to_text(lists: pa.Array) -> pa.Array:
        strings = _strings(spec.value).take(lists.flatten())
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), " ")

    return tokens.withColumn(decoded, to_text(F.col(ids)))
