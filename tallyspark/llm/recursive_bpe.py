"""Byte-level BPE by recursive DuckDB queries, and decoding by ordered aggregation.

Each Python worker has its own in-memory DuckDB with the table of merges. The words of a batch that it
has not met yet become rows of one token each, at first one byte. A recursive query joins neighbouring
tokens with the merges and contracts, in every word, the leftmost pair of the least rank, until no pair
of the word merges; finished words leave the recursion. Tokens are put back together by joining
their bytes in the order of their positions.

Words follow from the split pattern, which never matches across the start of a space that a word follows.
So texts are cut there first, and only runs that the worker does not know are matched and merged. Cutting,
looking up and joining happen in Arrow, once for each distinct run of a batch. What a worker knows is cut
down to the runs of the last texts when it exceeds a bound; nothing is shuffled.

Ids are packed as little-endian unsigned 32-bit integers. Whole texts are encoded; strings of special
tokens are ordinary text. NULL and empty texts give no ids, and rows with equal texts equal ids.
"""

from __future__ import annotations

import base64
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .pair_bpe import PRE_TOKEN, cut
from .text_batches import bounded_slices, concat_arrays, ready_workers, text_or_empty, tokenizer_path

# What a worker knows is cut down beyond this many runs and words, or bytes of them.
KNOWN_RUNS = 500_000
KNOWN_BYTES = 50_000_000
WORDS_PER_QUERY = 50_000
# Words with more bytes are merged by a query that contracts all occurrences of a pair at once.
LONG_WORD = 64
CODED = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])
KNOWN = pa.schema([("run", pa.string()), *CODED])

# Positions grow from word to word. A token that was merged into the one before it becomes NULL.
MERGE_WORDS = """
WITH RECURSIVE state(position, word, token) USING KEY (position) AS (
    SELECT position, word, token FROM words
  UNION ALL (
    WITH neighbours AS MATERIALIZED (
        SELECT *, lag(position) OVER around AS before, lead(word) OVER around AS next_word, lead(token) OVER around AS following
        FROM state WHERE token IS NOT NULL
        WINDOW around AS (ORDER BY position)
    ), leftmost AS (
        SELECT word, min(rank << 32 | position) AS least, least >> 32 AS least_rank, least & 4294967295 AS place
        FROM neighbours JOIN merges ON pair = token::BIGINT << 32 | following
        WHERE next_word = word
        GROUP BY word
    )
    SELECT position, word, CASE WHEN position = place THEN least_rank WHEN before IS DISTINCT FROM place THEN token END
    FROM neighbours JOIN leftmost USING (word)
  )
)
SELECT word, position, token FROM state WHERE token IS NOT NULL
"""

# The same for long words. All pairs of the least rank merge in one step where no later merge of the new token
# has a lower rank; of overlapping pairs ("aaa") every second one does.
MERGE_LONG_WORDS = """
WITH RECURSIVE state(position, word, token) USING KEY (position) AS (
    SELECT position, word, token FROM words
  UNION ALL
    SELECT position, word, CASE WHEN merges_here THEN rank WHEN NOT merged_away THEN token END
    FROM (
        SELECT *, coalesce(lag(merges_here) OVER in_word, false) AS merged_away, bool_or(merges_here) OVER (PARTITION BY word) AS goes_on
        FROM (
            SELECT *, least AND row_number() OVER (PARTITION BY word, least, run ORDER BY position) % 2 = 1
                      AND (ordered OR first_least = position) AS merges_here
            FROM (
                SELECT *, count_if(least AND NOT least_before) OVER in_word AS run,
                       min(CASE WHEN least THEN position END) OVER (PARTITION BY word) AS first_least
                FROM (
                    SELECT *, coalesce(lag(least) OVER in_word, false) AS least_before
                    FROM (
                        SELECT *, coalesce(rank = min(rank) OVER (PARTITION BY word), false) AS least
                        FROM (
                            SELECT *, lead(token) OVER in_word AS following FROM state WHERE token IS NOT NULL
                            WINDOW in_word AS (PARTITION BY word ORDER BY position)
                        ) LEFT JOIN merges ON pair = token::BIGINT << 32 | following
                    ) WINDOW in_word AS (PARTITION BY word ORDER BY position)
                ) WINDOW in_word AS (PARTITION BY word ORDER BY position)
            )
        ) WINDOW in_word AS (PARTITION BY word ORDER BY position)
    ) WHERE goes_on
)
SELECT word, position, token FROM state WHERE token IS NOT NULL
"""

WORD_TOKENS = "SELECT word, token, piece FROM ({}) JOIN pieces USING (token) ORDER BY position"
# DuckDB has no aggregate that joins binary values, so their hexadecimal text is joined.
DECODE = "SELECT word, unhex(string_agg(hex(piece), '' ORDER BY position)) FROM tokens JOIN pieces USING (token) GROUP BY word"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 text and rank on each line) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def merge_table(tokens: list[bytes]) -> pa.Table:
    """Every pair of tokens that together is a token: pair, rank, and whether merges of the result all rank higher."""
    ranks = {token: i for i, token in enumerate(tokens)}
    found = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    left, right, rank = np.array(found, np.int64).reshape(-1, 3).T
    earlier = np.union1d(left[left > rank], right[right > rank])
    return pa.table({"pair": left << 32 | right, "rank": rank, "ordered": ~np.isin(rank, earlier)})


class RecursiveBpe:
    """Encoder and decoder for one list of ranked tokens."""

    def __init__(self, tokens: list[bytes], merges: pa.Table):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        self.db.register("given", merges)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.db.register("given", pa.table({"token": pa.array(range(len(tokens)), pa.int32()), "piece": pa.array(tokens, pa.binary())}))
        self.db.execute("CREATE TABLE pieces AS SELECT * FROM given")
        self.db.unregister("given")
        ranks = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Runs and words with their packed ids and the bytes that these spell.
        self.known = KNOWN.empty_table()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of all texts, and the bytes that they spell."""
        split = cut(pa.array(texts, pa.string()))
        runs = split.flatten().dictionary_encode()
        places = self._places(runs.dictionary)
        if places.null_count:
            self._learn(runs.dictionary.filter(places.is_null()))
            places = self._places(runs.dictionary)
        ids, spelled = self._joined(split.offsets, places.take(runs.indices))
        if len(self.known) > KNOWN_RUNS or self.known.nbytes > KNOWN_BYTES:
            self.known = self.known.take(places)
        return ids.to_pylist(), spelled.to_pylist()

    def _places(self, runs: pa.Array) -> pa.Array:
        """Where runs or words stand among the known ones; NULL for new ones."""
        return pc.index_in(runs, value_set=self.known["run"].combine_chunks())

    def _joined(self, offsets: pa.Array, places: pa.Array) -> list[pa.Array]:
        """Ids and spelled bytes of sequences of known runs or words."""
        columns = (self.known[name].combine_chunks().take(places) for name in CODED.names)
        return [pc.binary_join(pa.ListArray.from_arrays(offsets, column), b"") for column in columns]

    def _remember(self, new: list[pa.Table]) -> None:
        self.known = pa.concat_tables([self.known, *new]).combine_chunks()

    def _learn(self, runs: pa.Array) -> None:
        """Merge the new words of new runs, then put the runs together."""
        split = list(map(PRE_TOKEN.findall, runs.to_pylist()))
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        new = words.dictionary.filter(self._places(words.dictionary).is_null())
        # Words of one length need about as many steps.
        new = new.take(pc.sort_indices(pc.binary_length(new)))
        short = pc.sum(pc.less_equal(pc.binary_length(new), LONG_WORD)).as_py() or 0
        merged = [self._merge(new[i : min(short, i + WORDS_PER_QUERY)], MERGE_WORDS) for i in range(0, short, WORDS_PER_QUERY)]
        self._remember(merged + [self._merge(new[i : i + 1], MERGE_LONG_WORDS) for i in range(short, len(new))])
        offsets = pa.array(np.cumsum([0, *map(len, split)]), pa.int32())
        coded = self._joined(offsets, self._places(words.dictionary).take(words.indices))
        # A run of just one word is known by now.
        self._remember([pa.table([runs, *coded], schema=KNOWN).filter(self._places(runs).is_null())])

    def _merge(self, words: pa.Array, query: str) -> pa.Table:
        """The words with their tokens and the bytes that these spell."""
        sizes = pc.binary_length(words).to_numpy()
        symbols = self.byte_ids[np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        self.db.register("words", pa.table({"position": np.arange(len(word), dtype=np.int32), "word": word, "token": symbols}))
        merged = self.db.sql(WORD_TOKENS.format(query)).to_arrow_table().combine_chunks()
        starts = np.append(0, np.cumsum(np.bincount(merged["word"], minlength=len(words)))).astype(np.int32)
        packed = merged["token"].to_numpy().astype("<u4")
        ids = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(4 * starts), pa.py_buffer(packed)])
        spelled = pc.binary_join(pa.ListArray.from_arrays(starts, merged["piece"].chunk(0)), b"")
        return pa.table([words, ids, spelled], schema=KNOWN)

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that packed ids spell."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
        word = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
        self.db.register("tokens", pa.table({"word": word, "position": np.arange(len(ids)), "token": ids}))
        found = dict(self.db.sql(DECODE).fetchall())
        return [found.get(i, b"") for i in range(len(packed))]


_coders: dict[int, RecursiveBpe] = {}


def _coder(shared) -> RecursiveBpe:
    """The coder of this Python worker, made once for each broadcast vocabulary."""
    key, tokens, merges = shared.value
    if key not in _coders:
        _coders.clear()
        _coders[key] = RecursiveBpe(tokens, merges)
    return _coders[key]


def _shared_ranks(spark: SparkSession, rank_file: str):
    ready_workers(spark)
    tokens = read_ranks(rank_file)
    return spark.sparkContext.broadcast((hash(tuple(tokens)), tokens, merge_table(tokens)))


def encode_and_decode(spark: SparkSession, text: Column | str, rank_file: str) -> Column:
    """Struct of ``ids`` (packed ids of the whole text) and ``decoded`` (the bytes that they spell)."""
    shared = _shared_ranks(spark, rank_file)

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        coder, parts = _coder(shared), []
        for part in bounded_slices(texts):
            ids, decoded = coder.encode(part.to_pylist())
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], fields=list(CODED)))
        return concat_arrays(parts, CODED)

    return coded(text_or_empty(text))


def decode(spark: SparkSession, ids: Column | str, rank_file: str) -> Column:
    """The bytes that packed ids spell; NULL gives NULL."""
    shared = _shared_ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def spelled(packed: pa.Array) -> pa.Array:
        coder, parts = _coder(shared), []
        for part in bounded_slices(packed):
            values = part.to_pylist()
            decoded = coder.decode([v or b"" for v in values])
            parts.append(pa.array([None if v is None else d for v, d in zip(values, decoded)], pa.binary()))
        return concat_arrays(parts, pa.binary())

    return spelled(ids)


def document_tokens(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both sides.

    Columns: doc_id, n_tokens, ids_sha256 (of the packed ids), decoded_sha256. One row for each row of
    ``documents``.
    """
    rank_file = rank_file or tokenizer_path("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", encode_and_decode(spark, "text", rank_file).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
