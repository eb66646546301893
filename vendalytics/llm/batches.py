"""Small helpers to run Python over columns in Arrow batches, with bounded memory per step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_STEP = 512


def steps(batches: Iterator[pa.RecordBatch], rows: int = ROWS_PER_STEP) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding to Python text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def record_batch(**columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def word_bounds(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words joined by one blank, with each word's start and end offset in that text.

    ``bytes.split`` separates at exactly the blanks 0x20 and 0x09-0x0D.
    """
    joined = b" ".join(text.split())
    if not joined:
        none = np.zeros(0, np.int64)
        return joined, none, none
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


# All that separates words made of letters, digits and characters beyond ASCII, in lower-cased text.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of a column of texts, only A-Z lower-cased: (distinct words, index of each word, text of each word).

    A null text has no words.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN_WORDS)
    coded = pc.list_flatten(lists).dictionary_encode()
    index, text = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    words = coded.dictionary.to_pylist()
    if "" in words:  # before a separator that starts a text, or after one that ends it
        real = index != words.index("")
        index, text = index[real], text[real]
    return words, index, text
