"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of doc_id and joined into one stream of
token ids, each document closed by an end id. Every range of documents becomes one
Arrow IPC file whose rows are sequences of exactly ``sequence_length`` ids:

* ``ids``: fixed-size list of ids, as uint16 where the vocabulary allows it
* ``mask``: fixed-size list of booleans, false for the padding that fills up the last row
* ``ends``: the documents that end in this row, with the position of their end id

A reader maps a file into memory and takes any row's ids without copying or decoding.
Files of several ranges follow each other by number, so offsets in the whole stream are
the ids before a file plus those inside it.

Each task writes under a name of its own and then moves the file to its final name, so a
repeated task leaves one whole file. The folder may be any URI that Arrow's file systems open.
NULL texts count as empty and give only the end id. Rows with equal doc_id stay separate
documents; a NULL doc_id sorts first. An empty table gives no files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_folder
from ..sources.tables import read_table
from .text_batches import bounded_slices, text_or_empty, tokenizer_path
from .token_cache import TEXT_BYTES, WordIds
from .word_tokens import WordTokenizer, shared_tokenizer

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 512
TEXT_BYTES_PER_FILE = 256_000_000


def file_schema(sequence_length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        [
            ("ids", pa.list_(id_type, sequence_length)),
            ("mask", pa.list_(pa.bool_(), sequence_length)),
            ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("position", pa.int32())]))),
        ]
    )


class SequenceWriter:
    """Cuts a stream of documents' ids into rows of equal length and writes them to one file."""

    def __init__(self, sink, sequence_length: int, id_type: pa.DataType):
        self.schema, self.length = file_schema(sequence_length, id_type), sequence_length
        self.file = pa.ipc.new_file(sink, self.schema)
        self.kind = id_type.to_pandas_dtype()
        self.waiting: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int]] = []
        self.held = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents; ``ends`` are the positions of their end ids in ``ids``."""
        self.docs += zip(doc_ids, (self.held + ends).tolist())
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.length * ROWS_PER_BATCH:
            self._write(self.held // self.length)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()

    def _write(self, rows: int) -> None:
        stream, size = np.concatenate(self.waiting), rows * self.length
        real = min(size, self.held)
        body = np.zeros(size, self.kind)
        body[:real] = stream[:real]
        ended = [d for d in self.docs if d[1] < size]
        row_ends = np.searchsorted([p for _, p in ended], np.arange(1, rows + 1) * self.length)
        marks = pa.StructArray.from_arrays(
            [pa.array([i for i, _ in ended], pa.int64()), pa.array([p % self.length for _, p in ended], pa.int32())],
            fields=list(self.schema.field("ends").type.value_type),
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(body), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < real), self.length),
            pa.ListArray.from_arrays(pa.array(np.append(0, row_ends), pa.int32()), marks),
        ]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting, self.held = [stream[real:]], self.held - real
        self.docs = [(i, p - size) for i, p in self.docs[len(ended) :]]


_encoders: dict[int, tuple[WordTokenizer, WordIds]] = {}


def _encoder(shared: Broadcast) -> tuple[WordTokenizer, WordIds]:
    """This Python worker's tokenizer and the tokens of words it met in earlier tasks."""
    if shared.value[0] not in _encoders:
        _encoders.clear()
        tokenizer = WordTokenizer(shared.value[1])
        _encoders[shared.value[0]] = tokenizer, WordIds(tokenizer.ids)
    return _encoders[shared.value[0]]


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    files: int | None = None,
) -> DataFrame:
    """Encode ``doc_id, text`` rows into files under ``folder``; one row (part, path, n_ids) for each file."""
    spark = docs.sparkSession
    tokenizer = shared_tokenizer(spark, tokenizer_file)
    if files is None:
        volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-volume // TEXT_BYTES_PER_FILE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        encoder, cache = _encoder(tokenizer)
        top = max(end_id, encoder.largest_id)
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        own, path = f"{root}/.{part:06d}-{uuid.uuid4().hex}", f"{root}/{part:06d}.arrow"
        total = 0
        with store.open_output_stream(own) as sink:
            writer = SequenceWriter(sink, sequence_length, pa.uint16() if top < 2**16 else pa.uint32())
            while first is not None:
                keys, done = first.column(0).to_pylist(), 0
                for texts in bounded_slices(first.column(1), TEXT_BYTES):
                    ids, offsets = cache.encode(texts)
                    ends = offsets[1:]
                    writer.add(
                        keys[done : done + len(texts)], np.insert(ids, ends, end_id), ends + np.arange(len(texts))
                    )
                    done += len(texts)
                    total += len(ids) + len(texts)
                # Idle memory would count against the executor.
                pa.default_memory_pool().release_unused()
                first = next(batches, None)
            writer.close()
        store.move(own, path)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [path], "n_ids": pa.array([total], pa.int64())}
        )

    ordered = docs.select("doc_id", text_or_empty("text").alias("text")).repartitionByRange(
        int(files), F.col("doc_id").asc_nulls_first()
    )
    return ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first()).mapInArrow(
        write, "part int, path string, n_ids bigint"
    )


def read_documents(store: fs.FileSystem, path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file in order: doc_id and all ids, the end id included."""
    carry: list[np.ndarray] = []
    with store.open_input_file(path) as source:
        file = pa.ipc.open_file(source)
        for b in range(file.num_record_batches):
            batch = file.get_batch(b)
            length = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").values.to_numpy()
            marks = batch.column("ends")
            row = np.repeat(np.arange(len(batch)), np.diff(marks.offsets.to_numpy()))
            start = 0
            stops = row * length + marks.values.field("position").to_numpy() + 1
            for doc_id, stop in zip(marks.values.field("doc_id").to_pylist(), stops.tolist()):
                yield doc_id, np.concatenate([*carry, ids[start:stop]])
                carry, start = [], stop
            carry.append(ids[start:].copy())


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row for each document in the files: doc_id, start in the whole stream, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows: list[tuple] = []
                for doc_id, ids in read_documents(store, path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file; the running total needs them in order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write every document's ids to files in the shared folder and read them back.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id),
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    tokenizer_file = tokenizer_file or tokenizer_path("word_bpe_49k.json")
    folder = fresh_folder(spark, "token-files")
    uri = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    store, root = fs.FileSystem.from_uri(uri)
    store.create_dir(f"{root}/ids", recursive=True)
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    written = write_token_files(docs, tokenizer_file, f"{uri}/ids", end_id)
    written.write.parquet(f"{folder}/files")
    return read_token_files(spark.read.parquet(f"{folder}/files"), f"{uri}/ids")
