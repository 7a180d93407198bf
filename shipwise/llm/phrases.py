"""Phrases whose words occur together far more often than apart.

Texts are packed into shards, sequences of word numbers small enough for one task. Each
shard gets an FM-index, whose rows are the places of the sequence sorted by the words that
follow. A phrase is an interval of rows. Putting a word before a phrase leads to another
interval, which the index finds from the words that precede the rows; all intervals are
extended at once. Intervals nest, so each phrase's extensions to the right lie inside its
own. Rows are sorted no further than the longest phrase reaches.

Counts of shards are added up. Only frequent phrases matter, and a phrase is never more
frequent than the pairs in it. So shards first count words and pairs and are told which of
their own pairs are frequent in all texts; longer phrases are counted within these alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, rows
from shipwise.session import save

LONGEST = 4
SHARD_WORDS = 1_000_000
"""A shard is closed once it has this many words. Its last text may make it longer."""

_BREAK = 0xFF  # in no UTF-8 text
_LETTERS = bytes(
    _BREAK if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


class PhraseIndex:
    """The FM-index of a sequence of word numbers, in which 0 separates pieces."""

    def __init__(self, words: np.ndarray, longest: int):
        self.words = np.concatenate((words, np.zeros(longest, words.dtype)))
        order = np.arange(len(words))
        for ahead in reversed(range(longest)):
            order = order[np.argsort(self.words[order + ahead], kind="stable")]
        self.order = order
        before = words[order - 1]
        # Row i goes on from row source[i] when the word before that one is put in front.
        self.source = np.argsort(before, kind="stable")
        self.first = before[self.source]

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct phrases of each length from 1, as rows of word numbers, and their counts."""
        interval = np.zeros(len(self.order), np.int64)  # the empty phrase: all rows
        for length in range(1, longest + 1):
            came = interval[self.source]
            new = np.append(True, (self.first[1:] != self.first[:-1]) | (came[1:] != came[:-1]))
            interval = np.cumsum(new)
            start = np.flatnonzero(new)
            found = self.words[self.order[start][:, None] + np.arange(length)]
            whole = (found != 0).all(axis=1)
            yield found[whole], np.diff(start, append=len(new))[whole]


def _keys(found: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """Phrases as texts: their words joined by spaces."""
    columns = [vocabulary.take(pa.array(found[:, i] - 1)) for i in range(found.shape[1])]
    return pc.binary_join_element_wise(*columns, " ")


def _slices(found: np.ndarray, counts: np.ndarray, size: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(found), size):
        yield found[i : i + size], counts[i : i + size]


def number_words(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The texts as shards of one language each: ``lang``, its distinct ``words`` and
    ``text``, their numbers from 1 in the order of the texts (packed 32-bit integers)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, parts) in shards.items():
                words = pa.array([w.decode() for w in list(numbers)[1:]], pa.string())
                words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
                yield batch_of([pa.array([lang]), words, pa.array([np.concatenate(parts).tobytes()])], ["lang", "words", "text"])

        shards, size = {}, 0
        for batch in batches:
            for lang, text in rows(batch):
                words = text.encode().translate(_LETTERS).replace(b"\xff", b" \xff ").split()
                if lang not in shards:
                    numbers = defaultdict(None, {b"\xff": 0})
                    numbers.default_factory = numbers.__len__
                    shards[lang] = numbers, []
                numbers, parts = shards[lang]
                words.append(b"\xff")
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= shard_words:
                    yield from close()
                    shards, size = {}, 0
        yield from close()

    texts = docs.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(pack, "lang string, words array<string>, text binary")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of each shard. The empty phrase stands before every word."""
    for batch in batches:
        for i in range(len(batch)):
            # One shard at a time, and its words stay in Arrow's memory.
            shard, lang, vocabulary, text = (column[i] for column in batch.columns)
            shard, lang, vocabulary, words = shard.as_py(), lang.as_py(), vocabulary.values, np.frombuffer(text.as_buffer(), np.int32)
            names = ["shard", "lang", "phrase", "n"]
            yield batch_of([pa.array([shard]), pa.array([lang]), pa.array([""]), pa.array([int(np.count_nonzero(words))])], names)
            for found, counts in PhraseIndex(words, 2).phrases(2):
                for some, n in _slices(found, counts):
                    yield batch_of([pa.array([shard] * len(n)), pa.array([lang] * len(n)), _keys(some, vocabulary), n], names)


def _count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of three words and more of each shard, all of whose pairs are in ``pairs``."""
    for batch in batches:
        for i in range(len(batch)):
            lang, vocabulary, text, pairs = (column[i] for column in batch.columns)
            lang, vocabulary, pairs = lang.as_py(), vocabulary.values, pairs.as_py()
            words = np.frombuffer(text.as_buffer(), np.int32).astype(np.int64)
            numbers = {word: number for number, word in enumerate(vocabulary.to_pylist(), 1)}
            known = np.sort([numbers[a] << 32 | numbers[b] for a, b in (pair.split(" ") for pair in pairs)])
            here = words[:-1] << 32 | words[1:]
            linked = known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here
            # Keep words in two linked pairs or next to such a word, with a break after each stretch.
            middle = np.concatenate(([False], linked[:-1] & linked[1:], [False]))
            kept = middle.copy()
            kept[:-1] |= middle[1:]
            kept[1:] |= middle[:-1]
            at = np.flatnonzero(kept)
            ends = ~np.append(linked, False)[at]
            shorter = np.insert(words[at], np.flatnonzero(ends) + 1, 0)
            if not len(shorter):
                continue
            for found, counts in PhraseIndex(shorter, LONGEST).phrases(LONGEST):
                if found.shape[1] > 2:
                    for some, n in _slices(found, counts):
                        yield batch_of([pa.array([lang] * len(n)), _keys(some, vocabulary), n], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, min_count: int = 30, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to four words that occur at least
    ``min_count`` times in their language, overlaps included. The empty phrase has the
    number of words."""
    shards = save(number_words(docs, shard_words).withColumn("shard", F.monotonically_increasing_id()), "phrase_shards")
    short = shards.select("shard", "lang", "words", "text").mapInArrow(_count_pairs, "shard long, lang string, phrase string, n long")
    total = F.sum("n").over(Window.partitionBy("lang", "phrase"))
    short = save(short.withColumn("n", total).where(F.col("n") >= min_count), "frequent_pairs")
    pairs = short.where("phrase like '% %'").groupBy("shard").agg(F.collect_list("phrase").alias("pairs"))
    longer = shards.join(pairs, "shard").select("lang", "words", "text", "pairs").mapInArrow(_count_longer, "lang string, phrase string, n long")
    longer = longer.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return short.groupBy("lang", "phrase").agg(F.first("n").alias("n")).union(longer)


def _first(phrase: str, words: Column | int) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.lit(words) if isinstance(words, int) else words)


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that hold together best.

    ``a`` counts the phrase and ``n`` all words of its language. Of all cuts into two parts,
    which occur ``l`` and ``r`` times, the one with the smallest ``score``, 2,000,000 * a /
    (l + r) rounded down, counts; of equal ones the first. A phrase is left out if one that
    is a word longer and holds it occurs ``covered`` percent as often or more. Ranks go by
    score, ``a`` and the phrase in byte order.

    Words are separated by spaces and tabs, and phrases end at line ends and at ``.,;:!?``.
    A-Z are lower-cased. Null texts hold no words, a null language is ``und``, repeated rows
    count again, and other columns are ignored. No text gives no row.
    """
    known = save(frequent_phrases(docs, min_count, shard_words), "frequent_phrases")
    size = F.size(F.split("phrase", " "))
    phrases = known.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    longer = phrases.where("size > 2")
    inside = F.explode(F.array(_first("phrase", F.col("size") - 1), _first("phrase", 1 - F.col("size"))))
    wider = longer.select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("wider"))
    lone = phrases.join(wider, ["lang", "phrase"], "left").where(
        F.col("wider").isNull() | (F.col("wider").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * covered)
    )

    cuts = lone.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _first("phrase", F.col("cut"))).withColumn("right", _first("phrase", F.col("cut") - F.col("size")))
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", exact.cast("long"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order))
    words = known.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
