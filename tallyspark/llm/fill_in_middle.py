"""Fill-in-the-middle training texts, put together from sorted pieces.

A text is cut into units (lines), and two cuts that follow from its doc_id divide it into a prefix, a
middle and a suffix. The output puts the middle last, behind a mark:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, where it is empty or contains a mark

No task has to hold an output. Documents leave their task as pieces of whole units, keyed by document and
output position. One exchange by document with a sort inside its partitions brings the pieces into output
order, and they stream into digests or files. To restore a text, the pieces of its output get new positions
from the marks alone and are sorted again where they are.

NULL texts count as empty, and a NULL doc_id as the empty string. Rows that repeat both id and text give equal
outputs, one for each row; a unit longer than a piece is cut further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_batches import ready_workers, text_or_empty

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
# Order of the parts in the original text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_BYTES = 64_000
BATCH_BYTES = 4_000_000
SEED = 7

# Position 0 of every document holds its cut; pieces follow from position 1.
PIECES = "doc_id bigint, text_hash bigint, position bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, piece binary"
KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Rates:
    """Percentages of texts that are transformed and, of these, that put the suffix first."""

    transformed: int = 100
    suffix_first: int = 50


def pieces_of(part: bytes) -> Iterator[bytes]:
    """Cut a part after line ends, or inside a line that is longer than a piece."""
    start = 0
    while start < len(part):
        end = start + PIECE_BYTES
        if end < len(part):
            end = part.rfind(b"\n", start, end) + 1 or end
        yield part[start:end]
        start = end


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


def transform(doc_id: int | None, text: bytes, seed: int, rates: Rates) -> tuple[tuple, list[tuple[bytes, bytes]]]:
    """The cut of a text (n, form, prefix_chars, middle_chars) and its parts in output order, with their marks."""
    ends = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1)
    if ends[-1] < len(text):
        ends = np.append(ends, len(text))
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, is_plain, is_spm = np.frombuffer(digest[:16], ">u4").tolist()
    if not text or any(mark in text for mark in MARKS) or is_plain % 100 >= rates.transformed:
        return (n, "plain", None, None), [(b"", text)]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    parts = {PREFIX: text[: ends[low]], MIDDLE: text[ends[low] : ends[high]], SUFFIX: text[ends[high] :]}
    spm = is_spm % 100 < rates.suffix_first
    order = (SUFFIX, PREFIX, MIDDLE) if spm else (PREFIX, SUFFIX, MIDDLE)
    cut = n, "spm" if spm else "psm", characters(parts[PREFIX]), characters(parts[MIDDLE])
    return cut, [(mark, parts[mark]) for mark in order]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded size; the last column holds the bytes that count."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split(" ") for column in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def output_pieces(docs: DataFrame, seed: int = SEED, rates: Rates = Rates()) -> DataFrame:
    """The outputs of ``doc_id, text`` rows as pieces, in output order within each partition."""
    ready_workers(docs.sparkSession)
    schema = _schema(PIECES)

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text_hash, text in _rows(batches):
            cut, parts = transform(doc_id, text, seed, rates)
            yield doc_id, text_hash, 0, *cut, None
            position = 1
            for mark, part in parts:
                for i, piece in enumerate(pieces_of(part) if part else [b""]):
                    yield doc_id, text_hash, position, None, None, None, None, piece if i else mark + piece
                    position += 1

    text = text_or_empty("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    pieces = rows.mapInArrow(lambda batches: _batches(emitted(batches), schema), PIECES)
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "position")


class Digest:
    """A SHA-256 digest that takes a text piece by piece."""

    def __init__(self):
        self.state = hashlib.sha256()
        self.add = self.state.update

    def result(self) -> bytes:
        return self.state.hexdigest().encode()


class WholeText:
    """The text itself, for callers that want it in one row."""

    def __init__(self):
        self.parts: list[bytes] = []
        self.add = self.parts.append

    def result(self) -> bytes:
        return b"".join(self.parts)


OUTPUTS = PIECES.replace("piece binary", "copies bigint, output binary, piece binary")


def _assembled(rows: Iterator[tuple], sink: Callable) -> Iterator[tuple]:
    """Each document's row with its output, and the pieces of that output at their places in the original.

    These places follow from the marks in the output, as for a reader that has nothing else.
    """
    key, last, held = None, -1, None

    def finished() -> Iterator[tuple]:
        if held is not None:
            yield *key, -1, *held, copies, output.result(), None

    for doc_id, text_hash, position, *cut, piece in rows:
        if position == 0 and (doc_id, text_hash) != key:
            yield from finished()
            key, held, copies, output, last, place = (doc_id, text_hash), cut, 1, sink(), 0, 0
        elif position == 0:
            copies += 1
        elif position != last:  # repeated rows repeat their pieces
            last = position
            output.add(piece)
            if held[1] != "plain" and piece[:3] in PLACES:
                place, piece = PLACES[piece[:3]] << 40, piece[3:]
            yield doc_id, text_hash, place, None, None, None, None, None, None, piece
            place += 1
    yield from finished()


RESTORED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary, restored binary"


def _restored(rows: Iterator[tuple], sink: Callable) -> Iterator[tuple]:
    held = None
    for doc_id, _, position, *cut, copies, output, piece in rows:
        if position == -1:
            if held is not None:
                yield from [(*held, text.result())] * times
            held, text, times = (doc_id, *cut, output), sink(), copies
        else:
            text.add(piece)
    if held is not None:
        yield from [(*held, text.result())] * times


def assemble(pieces: DataFrame, digests: bool = False) -> DataFrame:
    """One row for each document: its cut, its output, and the text restored from output and form.

    Columns: doc_id, n (units), form, prefix_chars, middle_chars, output, restored. With ``digests`` the last
    two hold hexadecimal SHA-256 digests, and no text is ever whole in memory.
    """
    sink = Digest if digests else WholeText
    outputs, restored = _schema(OUTPUTS), _schema(RESTORED)
    streamed = pieces.mapInArrow(lambda batches: _batches(_assembled(_rows(batches), sink), outputs), OUTPUTS)
    again = streamed.sortWithinPartitions(*KEY, "position")
    rows = again.mapInArrow(lambda batches: _batches(_restored(_rows(batches), sink), restored), RESTORED)
    return rows.withColumns({c: F.col(c).cast("string") for c in ("output", "restored")})


def document_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document transformed and restored.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256.
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    names = {"output": "output_sha256", "restored": "restored_sha256"}
    return assemble(output_pieces(docs), digests=True).withColumnsRenamed(names)
