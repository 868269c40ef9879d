"""Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# Characters of text handled at once; a longer text is a slice of its own.
SLICE_CHARS = 1 << 20


def text_slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of whole texts with about ``limit`` characters."""
    start, size = 0, 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit or at == len(texts):
            yield start, at
            start, size = at, 0


def add_columns(batches: Iterable[pa.RecordBatch], text: str,
                measure: Callable[[list[str]], dict[str, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The columns of ``batches`` but ``text``, with those that ``measure`` gives for a slice of texts.

    Other columns stay Arrow data, so ids keep all their digits next to
    nulls.  A null text counts as empty.
    """
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        kept = [i for i, name in enumerate(batch.schema.names) if name != text]
        for start, end in text_slices(texts):
            columns = [batch.column(i).slice(start, end - start) for i in kept]
            new = measure(texts[start:end])
            arrays = columns + [pa.array(values, schema.field(name).type) for name, values in new.items()]
            names = [batch.schema.names[i] for i in kept] + list(new)
            yield pa.RecordBatch.from_arrays(arrays, names=names)
