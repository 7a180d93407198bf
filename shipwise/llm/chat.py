"""Conversations as token sequences for training, with the loss on assistant texts only.

A turn becomes ``<|turn|>`` role ``<|says|>`` text ``<|end|>``. The three marks are ids
beyond the vocabulary and are spliced between separately encoded segments, so no text can
produce them. In the readable form, control strings that occur in a role or text (those of
this template and of other common ones) are escaped with a backslash after their first
character; the escape is reversible whatever a text holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, binary_column, rows
from shipwise.llm.bpe import encoder, vocabulary_path

CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>>", "</SYS>>")
"""What other templates and this one treat as control. No first character occurs later in
any of them, so occurrences never overlap."""

MARKS = ("<|turn|>", "<|says|>", "<|end|>")

_PLAIN = re.compile("|".join(rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(s[0])})\\(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS))


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turns(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per turn, in order within each conversation: ``conv_id``, ``turn``,
    ``token_ids`` (packed unsigned 32-bit integers), ``loss_mask`` (a byte per token) and
    ``n_chars`` of the readable form.

    Null roles and texts count as empty. Turns with equal numbers are ordered by role and
    text, and repeated rows are repeated turns. All turns of a conversation lie in one
    partition, sorted; a task holds one batch of them at a time.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary or vocabulary_path())
        turn, says, end = (np.array([len(bpe.token_bytes) + i], np.uint32) for i in range(len(MARKS)))
        extra = sum(map(len, MARKS))
        for batch in batches:
            roles = [r or "" for r in batch.column(2).to_pylist()]
            segments = [escape(s or "") for column in (roles, batch.column(3).to_pylist()) for s in column]
            ids = [np.frombuffer(packed, np.uint32) for packed in bpe.encode(segments)]
            parts, steps, bounds = [], [], [0]
            for role, role_ids, text_ids in zip(roles, ids, ids[len(roles) :]):
                parts += [turn, role_ids, says, text_ids, end]
                start = bounds[-1] + len(role_ids) + 2
                bounds.append(start + len(text_ids) + 1)
                if role == "assistant":
                    steps.append((start, start + len(text_ids)))
            # The loss goes on where an assistant text starts and off where it ends.
            change = np.zeros(bounds[-1] + 1, np.int8)
            for on, off in steps:
                change[on] += 1
                change[off] -= 1
            mask = np.cumsum(change[:-1], dtype=np.int8)
            chars = [extra + len(r) + len(t) for r, t in zip(segments, segments[len(roles) :])]
            yield batch_of(
                [batch.column(0), batch.column(1), binary_column(np.concatenate(parts), bounds), binary_column(mask, bounds), pa.array(chars, pa.int64())],
                ["conv_id", "turn", "token_ids", "loss_mask", "n_chars"],
            )

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(assemble, "conv_id long, turn long, token_ids binary, loss_mask binary, n_chars long")


def conversation_digests(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What can be read back from the output of ``format_turns``, per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all text under the loss mask, both decoded and unescaped;
    ``loss_chars`` counts the latter's code points. Turns are read in the order in which
    ``format_turns`` left them, one at a time, so a conversation may be of any length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary or vocabulary_path())
        says = len(bpe.token_bytes) + 1
        read = lambda ids: unescape(bpe.decode(ids.tobytes()).decode())
        current, done = None, []
        finish = lambda c: (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])
        for batch in batches:
            for conv_id, packed, mask, chars in rows(batch):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        done.append(finish(current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(packed, np.uint32)
                middle = int(np.flatnonzero(ids == says)[0])
                current[2].update(f"{read(ids[1:middle])}\n{read(ids[middle + 1 : -1])}\n".encode())
                loss = read(ids[np.frombuffer(mask, np.int8) > 0])
                current[4].update(loss.encode())
                current[1] += 1
                current[3] += len(loss)
                current[5] += chars
            if done:
                yield batch_of([pa.array(c) for c in zip(*done)], names)
                done = []
        if current is not None:
            yield batch_of([pa.array([v], pa.int64()) if i in (0, 1, 3, 5) else pa.array([v]) for i, v in enumerate(finish(current))], names)

    return formatted.select("conv_id", "token_ids", "loss_mask", "n_chars").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
