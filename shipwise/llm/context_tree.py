"""A byte-level language model by context-tree weighting.

Texts are coded byte by byte, and each byte as eight binary decisions. A decision is
counted under every context of 0 to ``DEPTH`` preceding bytes, which reach back across
spaces into the words before. Each context estimates a decision from its own counts
(Krichevsky and Trofimov: half a count more for either outcome), and the estimates of all
depths are mixed by how well the shorter and the longer contexts coded the training text.

A byte's probability depends on it and the bytes before it alone, so each distinct context
is scored once, however often it occurs:

1. texts are dealt into blocks of bounded size, and each block lists its distinct contexts
   and words with their counts in training texts, which Spark sums;
2. contexts are packed with the nearest byte first, so all longer contexts of a node lie
   together. One shuffle by the ``SPLIT`` nearest bytes gives every task whole subtrees. Only
   the few nodes above them span tasks; these are summed first, and every task then mixes
   its subtrees below them;
3. each block meets the scores of its own contexts and adds them up along its texts. No task
   holds more than one block's contexts, and every context that was counted has its node.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, rows
from shipwise.session import save

DEPTH = 5
"""Bytes in the longest contexts; 7 at most, as a context and its byte are one integer."""
SPLIT = 2
"""Contexts that agree in this many nearest bytes are mixed by one task."""

END = b"\n"
"""The token that ends a text; words hold no white space."""

BLOCK_BYTES = 32_000_000
"""Text in a block, about."""
PIECE_BYTES = 2_000_000
"""Text that a task looks at in one go."""
PIECE_CONTEXTS = 500_000
"""Contexts that a task mixes in one go, unless more agree in the nearest bytes."""


def byte_contexts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, given as its tokens: the byte with the ``DEPTH`` bytes
    before it, as one integer (the nearest byte highest, the byte itself lowest), and where
    each text starts.

    A space follows every word; before a text stand zeros and a space.
    """
    before = bytes(DEPTH - 1) + b" "
    joined = [before + b" ".join(tokens) for tokens in texts]
    sizes = np.array([len(text) for text in joined])
    data = np.frombuffer(b"".join(joined), np.uint8)
    contexts = np.zeros(len(data) - DEPTH, np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        contexts <<= 8
        contexts |= data[DEPTH - back : len(data) - back]
    # The bytes before a text are no part of it.
    own = np.ones(len(data), bool)
    first = np.cumsum(sizes) - sizes
    own[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return contexts[own[DEPTH:]], first - DEPTH * np.arange(len(texts))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows whose last column is a text, as many at a time as a piece holds; texts are cut
    into tokens."""
    held, size = [], 0
    for batch in batches:
        for *other, text in rows(batch):
            held.append((*other, [*(text or b"").lower().split(), END]))
            size += len(text or b"")
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _sums(keys: np.ndarray, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of the values of each (without values: how many)."""
    if values is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.diff(starts, append=len(keys)) if values is None else np.add.reduceat(values, starts)


def _block_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and contexts of a block, which is all that a task reads."""
    words, found, block = Counter(), [], None
    for piece in _pieces(batches):
        block = piece[0][0]
        for learn in (True, False):
            texts = [tokens for _, learns, tokens in piece if bool(learns) == learn]
            if not texts:
                continue
            for tokens in texts:
                words.update(tokens if learn else dict.fromkeys(tokens, 0))
            contexts, times = _sums(byte_contexts(texts)[0])
            found.append((contexts, times * learn))
    if block is None:
        return
    contexts, times = _sums(*(np.concatenate(x) for x in zip(*found)))
    names = ["block", "word", "context", "n"]
    texts, counts = list(words), np.fromiter(words.values(), np.int64, len(words))
    for at in range(0, len(texts), 100_000):
        part = texts[at : at + 100_000]
        yield batch_of([pa.array([block] * len(part), pa.int32()), pa.array(part, pa.binary()), pa.nulls(len(part), pa.int64()), counts[at : at + 100_000]], names)
    for at in range(0, len(contexts), 100_000):
        part = contexts[at : at + 100_000]
        yield batch_of([np.full(len(part), block, np.int32), pa.nulls(len(part), pa.binary()), part, times[at : at + 100_000]], names)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 6."""
    z = x + 6
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


@dataclass
class Level:
    """The nodes of one depth of the tree. A node is a context with the decisions already
    taken on the next byte (after a leading 1), which are the lowest byte of its ``key``.

    ``ones`` of its ``n`` next decisions in training texts were a 1; ``weighted`` is the
    logarithm of its mixed probability of all of them, and ``stop`` the weight of its own
    estimate against those of longer contexts.
    """

    key: np.ndarray
    ones: np.ndarray
    n: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, ones: np.ndarray, n: np.ndarray, longer: np.ndarray | None = None) -> Level:
        """``longer``: the sum of ``weighted`` over the next longer contexts, if there are any."""
        own = _log_gamma(ones + 0.5) + _log_gamma(n - ones + 0.5) - math.log(math.pi) - _log_gamma(n + 1.0)
        own = np.where(n > 0, own, 0.0)
        if longer is None:
            return cls(key, ones, n, own, np.ones(len(key)))
        weighted = np.logaddexp(own, longer) - math.log(2)
        return cls(key, ones, n, weighted, np.exp(own - math.log(2) - weighted))

    def sums(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The keys one byte shorter, which of them each node has, and their sums of ``ones``,
        ``n`` and ``weighted``."""
        eight = np.uint64(8)
        keys, at = np.unique(self.key >> eight >> eight << eight | self.key & np.uint64(255), return_inverse=True)
        return keys, at, [np.bincount(at, x, len(keys)) for x in (self.ones, self.n, self.weighted)]

    def mix(self, above: np.ndarray) -> np.ndarray:
        """Carry estimates of a 1 down to these nodes. Three rows, of the shorter contexts in
        ``above``: what they add to the estimate; the weight left to longer ones; and the
        estimate if no longer one was seen in training."""
        mixed, rest, best = above
        one = (self.ones + 0.5) / (self.n + 1)
        return np.stack([mixed + rest * self.stop * one, rest * (1 - self.stop), np.where(self.n > 0, mixed + rest * one, best)])


NOTHING_KNOWN = np.array([[0.0], [1.0], [0.5]])


@dataclass
class Subtrees:
    """The nodes of contexts that agree in their ``SPLIT`` nearest bytes with no others.

    ``levels`` start with the longest contexts; ``shorter[i]`` says which node of the next
    level each node of ``levels[i]`` belongs to. ``places`` and ``bits`` have the eight
    decisions on each context's last byte.
    """

    levels: list[Level]
    shorter: list[np.ndarray]
    places: list[np.ndarray]
    bits: list[np.ndarray]

    @classmethod
    def of(cls, contexts: np.ndarray, n: np.ndarray) -> Subtrees:
        """From distinct contexts in order, as unsigned integers."""
        byte, before = contexts & np.uint64(255), contexts & ~np.uint64(255)
        keys, ones, counts, places, bits, known = [], [], [], [], [], 0
        for i in range(8):
            key = before | np.uint64(1 << i) | byte >> np.uint64(8 - i)
            bit = (byte >> np.uint64(7 - i) & np.uint64(1)).astype(np.int64)
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            starts = np.flatnonzero(new)
            keys.append(key[starts])
            ones.append(np.add.reduceat(n * bit, starts))
            counts.append(np.add.reduceat(n, starts))
            places.append(np.cumsum(new) - 1 + known)
            bits.append(bit == 1)
            known += len(starts)
        levels, shorter = [Level.of(*(np.concatenate(x) for x in (keys, ones, counts)))], []
        for _ in range(DEPTH - SPLIT):
            key, at, sums = levels[-1].sums()
            levels.append(Level.of(key, *sums))
            shorter.append(at)
        return cls(levels, shorter, places, bits)

    def scores(self, top: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each context's last byte; ``top`` has the keys of the
        nodes above, in order, and ``estimates`` what ``mix`` gave for them."""
        key, at, _ = self.levels[-1].sums()
        above = estimates[:, np.searchsorted(top, key)[at]]
        for level, at in zip(self.levels[::-1], [*self.shorter[::-1], None]):
            above = level.mix(above)
            above = above if at is None else above[:, at]
        best = above[2]
        return sum(np.log10(np.where(bit, best[at], 1 - best[at])) for at, bit in zip(self.places, self.bits))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Subtrees]]:
    """Ordered contexts with their subtrees, cut only where the nearest bytes change."""
    held, size = [], 0

    def take(contexts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, Subtrees]:
        order = np.argsort(contexts)
        return contexts[order], Subtrees.of(contexts[order], n[order])

    for batch in batches:
        if not len(batch):
            continue
        held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
        size += len(batch)
        if size >= PIECE_CONTEXTS:
            contexts, n = (np.concatenate(x) for x in zip(*held))
            nearest = contexts >> np.uint64(8 * (DEPTH - SPLIT + 1))
            last = np.flatnonzero(nearest != nearest[-1])
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield take(contexts[:cut], n[:cut])
            held = [(contexts[cut:], n[cut:])]
            # If little could be taken, wait until there is as much again.
            size = 0 if len(contexts) - cut >= PIECE_CONTEXTS else len(contexts) - cut
    if held:
        yield take(*(np.concatenate(x) for x in zip(*held)))


def context_scores(contexts: DataFrame) -> DataFrame:
    """``score`` of every distinct ``context``: log10 of the probability of its last byte
    after the bytes before it, learned from all counts ``n`` (which may be 0)."""
    nearest = F.shiftrightunsigned("context", 8 * (DEPTH - SPLIT + 1))
    ordered = contexts.select("context", F.col("n").cast("long")).repartition(nearest).sortWithinPartitions("context")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trees in _subtrees(batches):
            key, _, sums = trees.levels[-1].sums()
            yield batch_of([key.astype(np.int64), *sums], ["key", "ones", "n", "longer"])

    summed = ordered.mapInArrow(add_up, "key long, ones double, n double, longer double").groupBy("key")
    # At most 255 decisions after each of 256 bytes, however large the corpus.
    rows = summed.agg(*(F.sum(c).alias(c) for c in ("ones", "n", "longer"))).orderBy("key").toPandas()
    levels, shorter = [Level.of(rows["key"].to_numpy(np.uint64), *(rows[c].to_numpy(float) for c in ("ones", "n", "longer")))], []
    for _ in range(SPLIT - 1):
        key, at, sums = levels[-1].sums()
        levels.append(Level.of(key, *sums))
        shorter.append(at)
    estimates = levels[-1].mix(np.repeat(NOTHING_KNOWN, len(levels[-1].key), axis=1))
    for level, at in zip(levels[-2::-1], shorter[::-1]):
        estimates = level.mix(estimates[:, at])
    top = levels[0].key

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, trees in _subtrees(batches):
            found = trees.scores(top, estimates)
            for at in range(0, len(own), 100_000):
                yield batch_of([own[at : at + 100_000].view(np.int64), found[at : at + 100_000]], ["context", "score"])

    return ordered.mapInArrow(score, "context long, score double")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from those where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies, for comparison)
    and ``score`` (the context tree), one row for each of ``docs``, also for rows that share a
    ``doc_id`` or have none. A null text counts as empty: one end token. If there is nothing
    to learn from, every decision has probability one half.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(size // BLOCK_BYTES + 1, 2 * spark.sparkContext.defaultParallelism)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    dealt = texts.select("block", "learn", "text").repartitionById(blocks, F.col("block"))
    contents = save(dealt.mapInArrow(_block_contents, "block int, word binary, context long, n long"), "block_contents")

    words = save(contents.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    learned, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    contexts = save(contents.where("context is not null").groupBy("context").agg(F.sum("n").alias("n")), "context_counts")
    scores = save(context_scores(contexts), "context_scores")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task reads one block: first its words and contexts, then its texts."""
        counts, found = {}, []

        def read() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, context, value, doc_id, text = batch.columns[1:]
                known = word.is_valid()
                counts.update(zip(word.filter(known).to_pylist(), value.filter(known).to_pylist()))
                known = context.is_valid()
                found.append((context.filter(known).to_numpy(), value.filter(known).to_numpy()))
                known = text.is_valid()
                yield batch_of([doc_id.filter(known), text.filter(known)], ["doc_id", "text"])

        keys = None
        for piece in _pieces(read()):
            if keys is None:
                keys, values = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(keys)
                keys, values = keys[order], values[order]
            doc_ids, tokens = zip(*piece)
            own, starts = byte_contexts(tokens)
            coded = pa.array(own).dictionary_encode()
            likely = values[np.searchsorted(keys, coded.dictionary.to_numpy())]
            sizes = np.array([len(x) for x in tokens])
            first = np.cumsum(sizes) - sizes
            n = np.fromiter((counts[w] for x in tokens for w in x), np.float64, sizes.sum())
            yield batch_of(
                [
                    pa.array(doc_ids, pa.int64()),
                    sizes,
                    np.add.reduceat((n > 0).astype(np.int64), first),
                    np.add.reduceat(np.log10((n + 1) / (learned + kinds + 1)), first),
                    np.add.reduceat(likely[coded.indices.to_numpy()], starts),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    tables = [
        contents.where("word is not null").select("block", "word").join(words, "word").select("block", "word", none("long", "context"), F.col("n").cast("double").alias("value"), none("long", "doc_id"), none("binary", "text")),
        contents.where("context is not null").select("block", "context").join(scores, "context").select("block", none("binary", "word"), "context", F.col("score").alias("value"), none("long", "doc_id"), none("binary", "text")),
        texts.select("block", none("binary", "word"), none("long", "context"), none("double", "value"), "doc_id", "text"),
    ]
    together = tables[0].union(tables[1]).union(tables[2]).repartitionById(blocks, F.col("block"))
    scored = together.sortWithinPartitions(F.col("text").isNotNull()).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
