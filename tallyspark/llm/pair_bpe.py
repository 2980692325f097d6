"""Byte-level BPE encoding by a pair occurrence index, and decoding.

The pre-tokens not met lately are laid out in one symbol array. An index
maps every mergeable pair to all its positions in that array. Active ranks are
taken in ascending order: one step merges all occurrences of a pair at once and
adds the pairs that this creates to the lists of their own ranks. Merging a pair
creates only pairs of higher rank, since a symbol can take part in merges only
after the merge that makes it, so one ascending pass gives the same tokens as
merging word by word.

No pre-token reaches across the start of a space that a word follows, so texts are cut there,
and each Python worker remembers the tokens of such runs within a bound. Cutting and looking up
happen in Arrow; only new runs become Python strings, some thousands at a time.
Whole texts are encoded; there is no shuffle. The vocabulary file is read where
the job is submitted and sent to the executors (a few MB).

NULL texts count as empty and give no tokens. A special token's string inside a
text becomes that token, as the file's added tokens ask for.
"""

from __future__ import annotations

import heapq
import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_batches import bounded_slices, concat_arrays, ready_workers, text_or_empty, tokenizer_path
from .token_cache import TEXT_BYTES, WordIds

# The split of byte-level BPE into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def cut(texts: pa.Array) -> pa.Array:
    """Cut each text before every space that a word follows; the runs of a text together are the text.

    A byte that no text has marks the places. Spaces before white space or control characters stay inside a run.
    """
    marked = pc.replace_substring_regex(texts, pattern=r" ([^\pZ\pC])", replacement=b"\xff \\1")
    split = pc.split_pattern(marked.view(pa.binary()), pattern=b"\xff")
    return pa.ListArray.from_arrays(split.offsets, split.values.view(pa.string()))


class PairIndexBpe:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.array([vocab[x] for x in letters], np.int32)
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[x] for x in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.left, self.right = left, right
        self.base = len(self.pieces) + 1
        # Narrow keys, where the vocabulary allows it, keep the searched table in the CPU's cache.
        self.key_type = np.uint32 if self.base**2 < 2**32 else np.uint64
        keys = ((left + 1) * self.base + right + 1).astype(self.key_type)
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        self.known = WordIds(self.merge_runs, self.special, self.runs)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, -1 for a pair that never merges."""
        keys = ((left.astype(np.int64) + 1) * self.base + right + 1).astype(self.key_type)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], -1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words`` in one run, and how many each word has."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        n = int(sizes.sum())
        # Position n stands for "no neighbour"; its symbol -1 is part of no pair.
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes)
        after[ends - 1] = n
        before[ends - sizes] = n
        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(positions: np.ndarray, right: np.ndarray) -> None:
            found = self.ranks(symbols[positions], symbols[right])
            kept = np.flatnonzero(found >= 0)
            if not len(kept):
                return
            kept = kept[np.argsort(found[kept], kind="stable")]
            found, positions = found[kept], positions[kept]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for rank, part in zip(found[np.append(0, cuts)].tolist(), np.split(positions, cuts)):
                if rank in occurrences:
                    occurrences[rank].append(part)
                else:
                    occurrences[rank] = [part]
                    heapq.heappush(active, rank)

        note(np.arange(n), after[:n])
        while active:
            rank = heapq.heappop(active)
            listed = occurrences.pop(rank)
            at = np.unique(np.concatenate(listed)) if len(listed) > 1 else listed[0]
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                at = np.unique(at)
                # Runs such as "aaa" merge from the left: every second occurrence of a run counts.
                fresh = np.append(True, after[at[:-1]] != at[1:])
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at] = self.merged[rank]
            symbols[gone] = -1
            after[at] = following
            before[following] = at
            preceding = before[at]
            known = preceding[preceding < n]
            note(np.concatenate([known, at]), np.concatenate([after[known], following]))
        kept = symbols[:n] >= 0
        running = np.append(0, np.cumsum(kept))
        return symbols[:n][kept], running[ends] - running[ends - sizes]

    def merge_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``runs`` in one run, and how many each has."""
        split = [*map(PRE_TOKEN.findall, runs)]
        ids, lengths = self.merge_words([*chain.from_iterable(split)])
        ends = np.cumsum([0, *map(len, split)])
        return ids, np.diff(np.append(0, np.cumsum(lengths))[ends])

    def runs(self, texts: pa.Array) -> pa.Array:
        """Each text in parts that are encoded on their own; a special token's string is one part."""
        if not self.special or not any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            return cut(texts)
        return pa.array([self.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    def split(self, text: str) -> list[str]:
        parts = self.special_split.split(text)
        return [w for part in parts for w in ([part] if part in self.special else PRE_TOKEN.findall(part))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one run, and each text's offsets in it."""
        return self.known.encode(texts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_coders: dict[int, PairIndexBpe] = {}


def _coder(shared) -> PairIndexBpe:
    """The coder of this Python worker, made once for each broadcast vocabulary."""
    if shared.value[0] not in _coders:
        _coders.clear()
        _coders[shared.value[0]] = PairIndexBpe(shared.value[1])
    return _coders[shared.value[0]]


def _shared_vocabulary(spark: SparkSession, tokenizer_file: str):
    ready_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    return spark.sparkContext.broadcast((hash(content), content))


def encode_and_decode(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Struct of ``ids`` (tokens of the whole text) and ``decoded`` (the text those ids spell)."""
    shared = _shared_vocabulary(spark, tokenizer_file)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        coder, parts = _coder(shared), []
        for part in bounded_slices(texts, TEXT_BYTES):
            ids, offsets = coder.encode(part)
            decoded = [coder.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            parts.append(pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], fields=list(ENCODED)))
        return concat_arrays(parts, ENCODED)

    return coded(text_or_empty(text))


def decode(spark: SparkSession, ids: Column | str, tokenizer_file: str) -> Column:
    """The text that a column of token ids spells; NULL ids give NULL."""
    shared = _shared_vocabulary(spark, tokenizer_file)

    @F.arrow_udf("string")
    def spelled(lists: pa.Array) -> pa.Array:
        coder = _coder(shared)
        return pa.array([None if x is None else coder.decode(x) for x in lists.to_pylist()], pa.string())

    return spelled(ids)


def document_round_trip(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document; token counts and digests of both sides.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas),
    decoded_sha256. One row for each row of ``documents``.
    """
    tokenizer_file = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", encode_and_decode(spark, "text", tokenizer_file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
    )
