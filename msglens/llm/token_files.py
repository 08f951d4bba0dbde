"""Token files: documents as word-aligned packed token ids, written and read by Spark tasks.

Ids are packed by Simple-8b coding. Each 64-bit word holds a 4-bit selector and as many ids of
one width as fit into the other 60 bits. An id of 2**60 or more takes a word of its own, an
escape that points into its block's list of full 64-bit values. A file is a run of blocks, each
decoded with a few array operations, followed by an index with every block's offset and every
document's id and length, so a reader can start at any block.

Files are written in ascending order of document id, one or more tasks each a file of its own.
A task names its file afresh and reports it only when it is complete; the list of reported
files is itself a table, so files that a lost or repeated task leaves behind are never read.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msglens.llm.pieces import ID_BYTES, PieceIds, pack_ids, part_marks
from msglens.llm.tables import open_store, stored, text_slices
from msglens.llm.word_bpe import read_spec
from msglens.session import job_dir

BLOCK_IDS = 1 << 18
#: Bytes of text whose new words are encoded together.
SLICE_BYTES = 1_000_000
WORDS_TOGETHER = 50
#: No word crosses from one lane of a block to the next, so that lanes are packed side by side.
LANE_IDS = 1 << 10
#: Ids in a word by selector; selector 0 is the escape, 15 is unused.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
_PAYLOAD = np.uint64((1 << 60) - 1)


class Block(NamedTuple):
    words: np.ndarray
    escapes: np.ndarray


def _runs(fits: np.ndarray, count: int) -> np.ndarray:
    """Where ``count`` neighbours from here on all fit."""
    have = 1
    while have < count and len(fits):
        step = min(have, count - have)
        fits = fits[:-step] & fits[step:]
        have += step
    return fits


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Where words start when each takes its count of ids, stepping through all lanes at once."""
    starts = np.zeros(len(counts), dtype=bool)
    at = np.arange(0, len(counts), LANE_IDS)
    ends = np.minimum(at + LANE_IDS, len(counts))
    while len(at):
        starts[at] = True
        at = at + counts[at]
        on = at < ends
        at, ends = at[on], ends[on]
    return np.flatnonzero(starts)


def pack(ids: np.ndarray) -> Block:
    """Pack unsigned 64-bit ids, each word taking as many as possible."""
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    selector = np.where(ids > _PAYLOAD, 0, 14).astype(np.int8)
    place = np.arange(len(ids), dtype=np.int32) % LANE_IDS
    for s in range(13, 0, -1):  # from wide to narrow, so that the largest count wins
        run = _runs(ids < (1 << int(WIDTHS[s])), int(COUNTS[s]))
        run &= place[: len(run)] <= LANE_IDS - COUNTS[s]
        selector[: len(run)][run] = s
    first = _word_starts(COUNTS[selector])
    chosen = selector[first]
    words = np.zeros(len(first), dtype=np.uint64)
    for s in np.flatnonzero(np.bincount(chosen, minlength=16)[1:]) + 1:
        rows = np.flatnonzero(chosen == s)
        word = np.full(len(rows), int(s) << 60, dtype=np.uint64)
        for k in range(COUNTS[s]):
            word |= ids[first[rows] + k] << np.uint64(k * WIDTHS[s])
        words[rows] = word
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return Block(words, ids[first[escaped]])


def unpack(block: Block) -> np.ndarray:
    """The ids of a packed block."""
    selector = (block.words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint64)
    for s in np.flatnonzero(np.bincount(selector)):
        rows = np.flatnonzero(selector == s)
        first, words = ends[rows] - COUNTS[s], block.words[rows]
        if s == 0:
            ids[first] = block.escapes[words.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[first + k] = (words >> np.uint64(k * WIDTHS[s])) & mask
    return ids


class _Writer:
    """Writes one file, holding one block of ids and the index."""

    def __init__(self, out) -> None:
        self._out, self._waiting, self._held = out, [], 0
        self._blocks: list[tuple[int, int]] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids))
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self._waiting)
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            block = pack(ids[at : at + size])
            self._blocks.append((len(block.words), len(block.escapes)))
            self._out.write(block.words.astype("<u8").tobytes() + block.escapes.astype("<u8").tobytes())
        self._waiting, self._held = [ids[whole:]], len(ids) - whole

    def close(self) -> tuple[int, int]:
        """Write the rest and the index; the numbers of documents and ids."""
        if self._held:
            self._flush(self._held)
        index = pa.table({"doc_id": pa.array(self._doc_ids, pa.int64()), "length": pa.array(self._lengths, pa.int64())})
        index = index.replace_schema_metadata({"blocks": json.dumps(self._blocks)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        tail = sink.getvalue()
        self._out.write(tail)
        self._out.write(struct.pack("<Q", len(tail)))
        return len(self._doc_ids), sum(self._lengths)


def _documents(file) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document's id, the number of ids before it in the file, and its ids."""
    size = file.size()
    tail = struct.unpack("<Q", file.read_at(8, size - 8))[0]
    index = pa.ipc.open_stream(file.read_at(tail, size - 8 - tail)).read_all()
    blocks = iter(json.loads(index.schema.metadata[b"blocks"]))
    at = start = 0
    held = np.empty(0, dtype=np.uint64)
    for doc_id, length in zip(index["doc_id"].to_pylist(), index["length"].to_pylist(), strict=True):
        parts = [held]
        have = len(held)
        while have < length:
            words, escapes = next(blocks)
            raw = np.frombuffer(file.read_at(8 * (words + escapes), at), dtype="<u8")
            at += 8 * (words + escapes)
            parts.append(unpack(Block(raw[:words], raw[words:])))
            have += len(parts[-1])
        ids = np.concatenate(parts) if len(parts) > 1 else held
        yield doc_id, start, ids[:length]
        held = ids[length:]
        start += length


class _LibraryEncoder:
    """Byte-level tokenizer that encodes each word once.

    Where every white-space character stands alone between two others, the tokenizer never
    joins characters across it from the left, so such texts are encoded word by word, each
    with the space or line end before it. All other texts go to the library whole.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = {t.content: number for number, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._pieces = PieceIds(self._encode_words)

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [pack_ids(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words without special tokens. The library takes less time for a few dozen words
        in one text, with such a token between them, than for as many texts."""
        if not self._special:
            return self._encode_all(words)
        mark, number = next(iter(self._special.items()))
        packed: list[bytes] = []
        joined = [mark.join(words[at : at + WORDS_TOGETHER]) for at in range(0, len(words), WORDS_TOGETHER)]
        for found in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(ids == number).tolist()
            held = ids.tobytes()
            packed.extend(held[ID_BYTES * start : ID_BYTES * end] for start, end in zip([0, *[e + 1 for e in ends]], [*ends, len(ids)], strict=True))
        return packed

    def _words(self, text: str) -> list[str] | None:
        """The words of ``text`` if it can be encoded word by word."""
        words = text.split()
        alone = len(text) == sum(map(len, words)) + len(words) - 1  # white space stands only singly, inside
        if not alone or "\x00" in text or any(s in text for s in self._special):
            return None
        text = part_marks(text, "\x00")
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; words new to this worker are encoded together."""
        parted = [self._words(text) for text in texts]
        self._pieces.learn(set().union(*filter(None, parted)))
        return [self._encode_all([text])[0] if words is None else self._pieces.join(words) for text, words in zip(texts, parted, strict=True)]


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> _LibraryEncoder:
    return _LibraryEncoder(spec)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in order of ``doc_id``.

    Returns the table of files: ``part`` (their order), ``path``, ``n_docs``, ``n_tokens`` and
    ``start``, the number of ids in earlier files. A null text is empty and holds only the end
    id; null document ids come first; equal ones stay separate documents in any order.
    """
    folder = f"{job_dir(docs.sparkSession, 'token-files')}/data"
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    end = pack_ids([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        part, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store, at = open_store(folder)
                store.create_dir(at)
                path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
                out = store.open_output_stream(open_store(path)[1])
                writer = _Writer(out)
            for rows in text_slices(batch, "text", SLICE_BYTES):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                for key, packed in zip(rows.column("doc_id").to_pylist(), encoder.encode_texts(texts), strict=True):
                    writer.add(key, np.frombuffer(packed + end, dtype="<u4"))
        if writer is not None:
            n_docs, n_tokens = writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}])

    files = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "part long, path string, n_docs long, n_tokens long"),
        "token-file-list",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents from a table of files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_bytes``, the ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, at = open_store(row["path"])
                rows, held = [], 0
                with store.open_input_file(at) as file:
                    for doc_id, before, ids in _documents(file):
                        packed = ids.astype("<u4").tobytes()
                        rows.append((doc_id, row["start"] + before, len(ids), packed))
                        held += len(packed)
                        if held > 8 << 20:
                            yield _rows(rows)
                            rows, held = [], 0
                yield _rows(rows)

    count = max(1, files.count())
    return files.repartition(count).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_bytes binary"
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "token_bytes": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))
