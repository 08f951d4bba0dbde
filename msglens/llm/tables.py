"""Tables that the text operators write once under the shared checkpoint folder and read back.

Writing a table cuts its lineage: what follows reads the files, so an expensive scan of the
texts runs once and a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs

from msglens.session import written as stored

__all__ = ["open_store", "stored", "text_slices"]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``limit`` bytes, one row at least.

    Vectorised text scans need several bytes of memory per character; this bounds them
    whatever the number of rows in an Arrow batch. No text is ever cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < len(sizes):
        yield batch.slice(first)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``uri``, and the path on it; a bare path is a shared mount."""
    return pafs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")
