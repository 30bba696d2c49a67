"""Conversations as training text, with a loss mask aligned by character offsets.

A conversation is rendered whole, ``<|im_start|>role<|im_sep|>text<|im_end|>`` for
each turn, and encoded once. The control strings are single tokens, so no other
token crosses the border of a text. A token is under the loss mask if its span
meets the span of an assistant text; spans are sorted, so a binary search tells.

Control strings inside texts lose their meaning: a backslash goes between ``<``
and ``|``, and one more where there are some already. ``unescape`` takes it away.

Rows of a conversation are ordered by turn, then role, then text; repeated rows
stay. Null texts and roles count as empty. Rows with a null conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
VOCABULARY = "byte_bpe_50k.json"
LEARNED_ROLE = "assistant"

_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The rendered conversation and the [start, end) spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token's span meets one of the sorted spans."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    following = np.searchsorted(spans[:, 1], offsets[:, 0], "right")
    return (following < len(spans)) & (offsets[:, 1] > spans[np.minimum(following, len(spans) - 1), 0])


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """(conv_id, formatted, ids, starts, ends, mask): the text, its tokens with their character spans, and the loss mask."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
                columns = [[], [], [], []]
                for (formatted, spans), tokens in zip(rendered, tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)):
                    offsets = np.array(tokens.offsets, np.int64).reshape(-1, 2)
                    for column, values in zip(columns, (tokens.ids, offsets[:, 0], offsets[:, 1], loss_mask(offsets, spans))):
                        column.append(values)
                ids, starts, ends, mask = columns
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([r[0] for r in rendered]), *(pa.array(c, pa.list_(pa.int32())) for c in (ids, starts, ends)),
                     pa.array(mask, pa.list_(pa.bool_()))], ["conv_id", "formatted", "ids", "starts", "ends", "mask"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(rows, f"conv_id {kind}, formatted string, ids array<int>, starts array<int>, ends array<int>, mask array<boolean>")


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the mask. Tokens that hold parts of one character share its span."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([first[1:], [True]])
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts[first].tolist(), ends[last].tolist()))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say: digests of their turns and of the text under the loss mask."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends, mask in zip(batch.column("formatted").to_pylist(), *(batch.column(c) for c in ("starts", "ends", "mask"))):
                turns = [(unescape(a), unescape(b)) for a, b in _TURN.findall(text)]
                learned = masked_text(text, *(np.asarray(x.values) for x in (starts, ends)), np.array(mask.as_py(), bool))
                out.append((len(turns), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                            len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c) for c in zip(*out))], ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(rows, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every conversation formatted and read back."""
    return read_back(format_conversations(conversations, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))
