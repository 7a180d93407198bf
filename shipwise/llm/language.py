"""Language of texts, with spans where languages are mixed.

Every word gets a score per language from the byte sequences it is made of. Languages
never seen in the word's script are ruled out. A Viterbi pass over the words then labels
the text: it follows the best language and pays ``SWITCH`` for changing it, so single
foreign words do not cut a span, while a passage in another language does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, rows, said_of_text
from shipwise.llm.bpe import groups

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
GRAM_BYTES = 4
SLOTS = 131_071
"""Byte sequences share this many counters (a prime)."""
SWITCH = 12.0
"""What a change of language costs, in units of natural log probability."""

SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590,
    "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0,
    "hangul jamo": 0x1100, "ethiopic": 0x1200, "other": 0x1380, "latin more": 0x1E00, "greek more": 0x1F00,
    "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00, "rest": 0xD7B0,
}
"""Where ranges of scripts start in Unicode."""
_SCRIPT_STARTS = np.array(list(SCRIPTS.values()))


class Vocabulary:
    """Distinct words of some texts, numbered in order of appearance."""

    def __init__(self):
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def read(self, text: str) -> np.ndarray:
        words = WORDS.findall(text.lower())
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counters of all words' byte sequences, where each word starts in them, and each
        word's script and number of letters."""
        encoded = [w.encode() for w in self.numbers]
        joined = np.frombuffer(b"".join([b"   " + w + b" " for w in encoded]), np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in encoded], np.int64) + 1
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat((GRAM_BYTES - 1) * np.arange(1, len(sizes) + 1), sizes)
        grams = np.zeros(len(at), np.int64)
        for back in range(GRAM_BYTES - 1, -1, -1):
            grams = grams << 8 | joined[at - back]
        script = np.searchsorted(_SCRIPT_STARTS, [ord(w[0]) for w in self.numbers], "right") - 1
        return grams % SLOTS, starts, script, np.array([len(w) for w in self.numbers])


@dataclass
class LanguageModel:
    """``grams``: log probability of each counter by language, less the mean over
    languages; ``scripts``: whether a language was seen in a script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        slots, starts, script, _ = vocabulary.features()
        scores = np.add.reduceat(self.grams[slots], starts, axis=0)
        possible = self.scripts[script]
        return np.where(possible | ~possible.any(axis=1, keepdims=True), scores, np.float32(-1e4))


def learn_languages(docs: DataFrame, rows_per_language: int = 4_000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null don't count.

    Of a language with more than ``rows_per_language`` rows, about that many are read,
    chosen by a hash of ``doc_id``. None if there is nothing to learn from.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS + len(SCRIPTS), np.int64))
        for batch in batches:
            texts = defaultdict(list)
            for text, lang in rows(batch):
                texts[lang].append(text)
            for lang, own in texts.items():
                for part in groups(own):
                    vocabulary = Vocabulary()
                    ids = np.concatenate([vocabulary.read(text) for text in own[part]])
                    if len(ids):
                        times = np.bincount(ids)
                        slots, starts, script, _ = vocabulary.features()
                        grams = np.repeat(times, np.diff([*starts, len(slots)]))
                        totals[lang][:SLOTS] += np.bincount(slots, grams, SLOTS).astype(np.int64)
                        totals[lang][SLOTS:] += np.bincount(script, times, len(SCRIPTS)).astype(np.int64)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield batch_of([pa.array([lang] * len(at), pa.string()), at, n[at]], ["lang", "slot", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    found = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    counts = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    column = found["lang"].to_pandas().map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    counts[found["slot"].to_numpy(), column] = found["n"].to_numpy()
    grams = counts[:SLOTS] + 0.5
    grams = np.log(grams / grams.sum(axis=0))
    scripts = counts[SLOTS:] > 0.01 * counts[SLOTS:].sum(axis=0)
    return LanguageModel(languages, (grams - grams.mean(axis=1, keepdims=True)).astype(np.float32), scripts)


def best_path(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word, for several texts at once.

    ``scores`` has a row per word, text after text; ``sizes`` the words of each text. All
    texts advance by one word at a time, the longest first, so that those still going on
    are always the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    going = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), "right")
    offsets = np.concatenate([[0], np.cumsum(going)])
    step = np.repeat(np.arange(longest), going)
    at = starts[np.arange(offsets[-1]) - offsets[step]] + step  # words by step, then text
    by_step = scores[at]
    stays = np.ones(by_step.shape, bool)
    leaders = np.zeros(len(at), np.int8 if scores.shape[1] < 128 else np.int32)
    value = by_step[: offsets[1]].copy() if longest else by_step
    for t in range(1, longest):
        here = slice(offsets[t], offsets[t + 1])
        before = value[: going[t]]
        leaders[here] = leader = before.argmax(axis=1)
        change = before.max(axis=1, keepdims=True) - switch
        np.greater_equal(before, change, out=stays[here])
        value[: going[t]] = np.maximum(before, change) + by_step[here]
    path = np.zeros(len(at), leaders.dtype)
    label = value.argmax(axis=1)  # of every text after its last word
    for t in range(longest - 1, -1, -1):
        n = going[t]
        path[offsets[t] : offsets[t + 1]] = label[:n]
        if t:
            kept = stays[offsets[t] : offsets[t + 1]][np.arange(n), label[:n]]
            label[:n] = np.where(kept, label[:n], leaders[offsets[t] : offsets[t + 1]])
    out = np.empty_like(path)
    out[at] = path
    return out


def identify_languages(docs: DataFrame, model: LanguageModel | None, beside: str | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row of ``docs``.

    With ``beside`` the rows of ``docs`` themselves, with the last three in a column of that name.

    ``lang_pred`` is the language with most letters, ``score`` its share of them. Spans
    cover the text's words in order: language, first word and number of words. A text that
    is null or has no letters is ``und`` with score 0 and no spans; so is every text if
    there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "lang_pred", "score", "spans"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in groups(texts):
                vocabulary = Vocabulary()
                read = [vocabulary.read(text or "") if model else np.empty(0, np.int32) for text in texts[part]]
                sizes = np.array([len(x) for x in read])
                found, shares, spans = ["und"] * len(read), np.zeros(len(read)), [[] for _ in read]
                if sizes.any():
                    ids = np.concatenate(read)
                    path = best_path(model.word_scores(vocabulary)[ids], sizes)
                    letters = vocabulary.features()[3][ids]
                    document = np.repeat(np.arange(len(read)), sizes)
                    width = len(model.languages)
                    table = np.bincount(document * width + path, letters, len(read) * width).reshape(-1, width)
                    first = np.flatnonzero(np.diff(document, prepend=-1) | np.diff(path, prepend=-1))
                    offset = np.cumsum(sizes) - sizes
                    for start, n in zip(first.tolist(), np.diff([*first, len(path)]).tolist()):
                        d = document[start]
                        spans[d].append((model.languages[path[start]], start - int(offset[d]), n))
                    for d in np.flatnonzero(sizes):
                        found[d] = model.languages[table[d].argmax()]
                        shares[d] = table[d].max() / table[d].sum()
                ids = batch.column(0)[part.start : part.stop]
                as_dicts = [[dict(zip(("lang", "first_word", "n_words"), s)) for s in own] for own in spans]
                yield batch_of([ids, pa.array(found, pa.string()), shares, pa.array(as_dicts, pa.list_(span))], names)

    schema = "lang_pred string, score double, spans array<struct<lang:string,first_word:long,n_words:long>>"
    if beside:
        return docs.withColumn(beside, said_of_text(label, schema))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, f"doc_id long, {schema}")


def learns(modulus: int, held_out: int) -> Column:
    """Whether a row is for learning: crc32 of its id, modulo ``modulus``, isn't ``held_out``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus != held_out, F.lit(False))
