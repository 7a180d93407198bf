"""Byte-pair encoding of whole texts, and decoding.

A text is cut into pieces (words with their leading space, numbers, punctuation, white
space) and every distinct piece is encoded once. New pieces are visited in sorted order,
which walks the trie of their bytes depth first: a prefix shared by several pieces keeps
its state, and only the bytes after it are worked out.

The state of a prefix is the last token of its encoding. Token ``t`` is that last token if
the prefix ends with the bytes of ``t`` and ``t`` can follow the last token of what stands
before it, that is, if no merge would have joined bytes across the seam. Following the
states backwards from the end of a piece gives its tokens.

Encodings equal those of the ``tokenizers`` library for byte-level BPE vocabularies.
Token ids travel as one binary value per text: unsigned 32-bit little-endian integers.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level BPE vocabularies of this family cut a text before merging."""

CACHED_PIECES = 300_000
"""Encodings a Python worker keeps; when there are more, it starts anew."""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def plain_pieces() -> re.Pattern:
    """``PIECES`` for the standard ``re`` module, which is several times as fast but lacks
    character properties: their members up to U+FFFF are spelled out."""
    characters = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    spelled = PIECES
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = regex.findall(name + "+", characters)
        members = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
        spelled = spelled.replace(f"{name}+", f"[{members}]+").replace(name, members)
    return re.compile(spelled.replace(r"\S", f"[^{members}]"))


class Encoder:
    """A byte-level BPE vocabulary, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {as_bytes(token): i for token, i in vocab.items()}
        self.longest = max(map(len, self.ids))
        self.formed = {i: -1 for i in self.ids.values()}  # the merge that forms a token; -1: a byte
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            self.merges[pair] = rank
            self.formed[vocab[left + right]] = rank
            self.halves[vocab[left + right]] = pair
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        size = max([*self.ids.values(), *special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in self.ids.items():
            self.token_bytes[i] = token
        for text, i in special.items():
            self.token_bytes[i] = text.encode()
        self.pieces = regex.compile(PIECES)
        self.plain_pieces = plain_pieces()
        self.known: dict[str, bytes] = {}
        self.seams: dict[int, bool] = {}  # by left << 32 | right

    def can_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left``: undo both tokens' merges, the latest
        first, and see that no earlier merge would have joined what met at the seam."""
        formed, merges, before = self.formed, self.merges, float("inf")
        while True:
            if merges.get((left, right), before) < before:
                return False
            if formed[left] > formed[right]:
                before, left = formed[left], self.halves[left][1]
            elif formed[right] >= 0:
                before, right = formed[right] + 1, self.halves[right][0]
            else:
                return True

    def _encode_pieces(self, pieces: set[str]) -> None:
        """Encode new pieces by a depth-first walk over the trie of their bytes."""
        ids, seams, longest, can_follow = self.ids, self.seams, self.longest, self.can_follow
        if len(seams) > 1_000_000:
            seams.clear()
        last: list[int] = [-1]  # last[i]: the last token of the first i bytes
        sizes: list[int] = [0]  # its length
        before = b""
        for word, piece in sorted((p.encode(), p) for p in pieces):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # One token fits. Most often it is the last one grown by a byte, or a short one.
                grown = end - 1 - sizes[end - 1]
                for start in (grown, *range(end - 1, max(0, end - longest) - 1, -1)):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        seam = last[start] << 32 | token
                        fits = seams.get(seam)
                        if fits is None:
                            fits = seams[seam] = can_follow(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    sizes.append(end - start)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= sizes[end]
            self.known[piece] = array("I", reversed(tokens)).tobytes()
            before = word

    def cut(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        beyond = len(text.encode("utf-16-le")) > 2 * len(text)  # characters over U+FFFF
        return (self.pieces if beyond else self.plain_pieces).findall(text)

    def encode(self, texts: list[str], special: bool = True) -> list[bytes]:
        """The token ids of each text, packed as unsigned 32-bit little-endian integers.

        Without ``special``, the names of special tokens in a text are ordinary characters.
        """
        cut = []
        for text in texts:
            if special and self.special_pattern is not None and self.special_pattern.search(text):
                parts: list[str] = []
                for part in self.special_pattern.split(text):
                    parts += [part] if part in self.special else self.cut(part)
                cut.append(parts)
            else:
                cut.append(self.cut(text))
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.known.update(self.special)
        new = {piece for pieces in cut for piece in set(pieces) if piece not in self.known}
        if new:
            self._encode_pieces(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> bytes:
        """The UTF-8 bytes of packed token ids; broken sequences become U+FFFD."""
        joined = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return joined.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, once per Python worker."""
    return Encoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def groups(texts: list, most: int = 4_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``most`` characters, at least one text each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (packed) of every row of ``docs``.

    A null text counts as empty and gives no tokens. Repeated rows stay repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary or vocabulary_path())
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for part in groups(texts, 1_000_000):
                packed = bpe.encode(texts[part])
                ids = batch.column(0)[part.start : part.stop]
                sizes = pa.array([len(p) // 4 for p in packed], pa.int64())
                yield batch_of([ids, sizes, pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids binary"
    )


def decode_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_tokens``, ``token_ids``) with the decoded ``text`` added."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary or vocabulary_path())
        for batch in batches:
            texts = pa.array([bpe.decode(p or b"") for p in batch.column(2).to_pylist()], pa.binary())
            yield batch_of([*batch.columns, texts.cast(pa.string())], ["doc_id", "n_tokens", "token_ids", "text"])

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, token_ids binary, text string"
    )
