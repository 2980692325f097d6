"""Chat formatting with loss masks aligned to tokens.

A conversation is rendered whole, encoded once with character offsets, and the sorted spans
of the assistant's texts are matched with the sorted token spans by binary search. The
template's marks are special tokens, so no token crosses the border of a text.

The template, for each turn in order:

    user         [INST] text [/INST]
    assistant    <s>text</s>
    other roles  [ROLE]role[/ROLE][INST] text [/INST]

A mark inside a text or role gets a backslash after its first character, and one that has
backslashes there gets one more, so every text can be read back exactly.

NULL texts and roles count as empty. Rows with equal turn numbers are ordered by role and
text; a NULL turn comes first; repeated rows are turns of their own. Rows without a conv_id
form one conversation. A conversation is one row, and so must fit into one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import ready_workers
from .word_tokens import shared_tokenizer

MARKS = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]"]
MARK_INSIDE = re.compile(r"([\[<])(\\*)(/?(?:INST\]|ROLE\]|s>))")
ESCAPED_MARK = re.compile(r"([\[<])\\(\\*)(/?(?:INST\]|ROLE\]|s>))")
TURN = re.compile(r"(?:\[ROLE\](.*?)\[/ROLE\])?\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>", re.DOTALL)

FORMATTED = pa.struct(
    [("text", pa.string()), *((name, pa.list_(pa.int32())) for name in ("ids", "starts", "ends")), ("mask", pa.list_(pa.bool_()))]
)
READ_BACK = pa.struct(
    [
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("learned", pa.list_(pa.string())),
        ("chars", pa.int64()),
    ]
)


def escape(text: str) -> str:
    return MARK_INSIDE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1\2\3", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        if role == "assistant":
            part = f"<s>{text}</s>"
            spans.append((at + 3, at + 3 + len(text)))
        else:
            part = f"[INST] {text} [/INST]"
            if role != "user":
                part = f"[ROLE]{escape(role)}[/ROLE]{part}"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def parse(formatted: str) -> list[dict]:
    """The turns of a formatted conversation."""
    turns = []
    for found in TURN.finditer(formatted):
        role, text, answer = found.groups()
        if answer is not None:
            turns.append({"role": "assistant", "text": unescape(answer)})
        else:
            turns.append({"role": "user" if role is None else unescape(role), "text": unescape(text)})
    return turns


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens inside a span; both lists are sorted, borders agree."""
    mask = np.zeros(len(offsets), bool)
    if spans and len(offsets):
        wanted = np.array(spans)
        first = np.searchsorted(offsets[:, 0], wanted[:, 0], "left")
        last = np.searchsorted(offsets[:, 0], wanted[:, 1], "left")
        for a, b in zip(first.tolist(), last.tolist()):
            mask[a:b] = True
    return mask


def text_under_mask(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> Iterator[str]:
    """The unescaped text of each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))).reshape(-1, 2)
    for first, end in edges.tolist():
        yield unescape(formatted[starts[first] : ends[end - 1]])


class ChatTokenizer:
    """A tokenizer that knows the template's marks as special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.add_special_tokens(MARKS)

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Token ids and the character span of each token."""
        encoded = self.library.encode(text, add_special_tokens=False)
        return encoded.ids, np.array(encoded.offsets, np.int64).reshape(-1, 2)


_tokenizers: dict[int, ChatTokenizer] = {}


def _tokenizer(shared) -> ChatTokenizer:
    if shared.value[0] not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[shared.value[0]] = ChatTokenizer(shared.value[1])
    return _tokenizers[shared.value[0]]


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each conversation: conv_id and ``formatted``.

    That is a struct of the text, its token ids, the first character of each token and the one
    after its last (``starts``, ``ends``), and the loss mask.
    """
    shared = shared_tokenizer(conversations.sparkSession, tokenizer_file)

    @F.arrow_udf("struct<text: string, ids: array<int>, starts: array<int>, ends: array<int>, mask: array<boolean>>")
    def formatted(all_turns: pa.Array) -> pa.Array:
        tokenizer, rows = _tokenizer(shared), []
        for turns in all_turns:
            text, spans = render(turns.as_py())
            ids, offsets = tokenizer.encode(text)
            rows.append((text, ids, offsets[:, 0], offsets[:, 1], token_mask(offsets, spans)))
        columns = zip(*rows) if rows else [[]] * len(FORMATTED)
        return pa.StructArray.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, FORMATTED)], fields=list(FORMATTED))

    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", formatted("turns").alias("formatted"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations from their text, token spans and mask alone; no text is encoded again.

    One row for each conversation: conv_id and ``back``, a struct of its ``turns``, the texts
    ``learned`` under its mask, and the number of ``chars`` of the formatted text.
    """
    ready_workers(conversations.sparkSession)

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>, chars: bigint>")
    def parsed(column: pa.Array) -> pa.Array:
        rows = []
        texts, *lists = (pc.struct_field(column, name) for name in ("text", "starts", "ends", "mask"))
        for i, text in enumerate(texts.to_pylist()):
            starts, ends, mask = (values[i].values.to_numpy(zero_copy_only=False) for values in lists)
            rows.append({"turns": parse(text), "learned": list(text_under_mask(text, starts, ends, mask)), "chars": len(text)})
        return pa.array(rows, READ_BACK)

    return conversations.select("conv_id", parsed("formatted").alias("back"))


def conversation_digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format all conversations and summarise what can be read back from the result.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each followed by a line feed),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """
    done = read_back(format_conversations(conversations, tokenizer_file))
    turns = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.concat_ws("", "back.learned")
    return done.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("back.chars").alias("formatted_chars"),
    )
