"""Toxic spans and document scores by a linear-chain conditional random field.

Every word has a hidden label, fine or toxic. The field weighs each word's evidence and
each pair of neighbouring labels; forward-backward gives the probability of the toxic
label at each word. A document's score is the probability that any of its suspect words is
toxic, taken one by one.

Labels are known for documents only, so words are labelled first: the suspects are words
over-represented in toxic documents, and out of these the fewest that explain the toxic
documents, taken greedily, are toxic where they stand in one. Texts that read the same count
once, so copies of one text don't make its ordinary words toxic. All words not chosen share
one weight. Between chosen words the chain therefore multiplies the same matrix again and again,
which a matrix power does at once, so a text costs as much as it has chosen words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, rows, said_of_text
from shipwise.session import save

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
AROUND = 6
"""Words on either side of a chosen word in a training sequence."""


@dataclass
class ToxicityModel:
    """``emit[w]``: weight of the toxic label for suspect ``w`` (0: any other word);
    ``step``: weights of neighbouring labels."""

    suspects: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def marginals(self, at: np.ndarray, words: np.ndarray, total: int) -> np.ndarray:
        """The probability of the toxic label at the suspects ``words``, which stand at
        places ``at`` of a text of ``total`` words."""
        step = np.exp(self.step)
        plain = step * np.exp([0.0, self.emit[0]])  # one more word that is no suspect
        values, vectors = np.linalg.eig(plain)
        inverse = np.linalg.inv(vectors)
        gaps = np.diff([-1, *at, total]) - 1
        gaps[0] = max(gaps[0] - 1, 0)  # no label stands before the first word's
        powers = (vectors[None] * (values / values.max())[None, None] ** gaps[:, None, None]) @ inverse
        own = np.exp(np.column_stack([np.zeros(len(at)), self.emit[words]]))
        forward, state = [], np.exp([0.0, self.emit[0]]) @ powers[0] if at[0] else None
        for gap, weights in zip(powers[1:], own):
            state = weights if state is None else state @ step * weights
            state = state / state.sum()
            forward.append(state)
            state = state @ gap
        backward, state = [], powers[-1] @ np.ones(2)
        for gap, weights in zip(powers[-2::-1], own[::-1]):
            backward.append(state)
            state = gap @ (step @ (weights * state))
            state = state / state.sum()
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(axis=1)


def _gradient(words: np.ndarray, labels: np.ndarray, times: np.ndarray, emit: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of the mean log likelihood of equally long labelled sequences,
    each of which occurs ``times`` times."""
    count, length = words.shape
    total = times.sum()
    own = np.exp(np.stack([np.zeros(words.shape), emit[words]], axis=2))
    move = np.exp(step)
    forward, backward = np.empty((length, count, 2)), np.ones((length, count, 2))
    forward[0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        state = forward[t - 1] @ move * own[:, t]
        forward[t] = state / state.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        state = (backward[t + 1] * own[:, t + 1]) @ move.T
        backward[t] = state / state.sum(axis=1, keepdims=True)
    single = forward * backward
    toxic = (single[..., 1] / single.sum(axis=2)).T
    d_emit = np.bincount(words.ravel(), ((labels - toxic) * times[:, None]).ravel(), len(emit))
    d_step = np.zeros((2, 2))
    for t in range(1, length):
        pair = forward[t - 1][:, :, None] * move * (own[:, t] * backward[t])[:, None, :]
        d_step -= (pair * (times / pair.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
    np.add.at(d_step, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), np.repeat(times, length - 1))
    return d_emit / total, d_step / total


def _fit(words: np.ndarray, labels: np.ndarray, times: np.ndarray, size: int, rounds: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood weights with a small penalty on their squares, by Adam."""
    weights = np.zeros(size + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        emit, step = weights[:size], weights[size:].reshape(2, 2)
        d_emit, d_step = _gradient(words, labels, times, emit, step)
        slope = np.concatenate([d_emit, d_step.ravel()]) - 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return weights[:size], weights[size:].reshape(2, 2)


def _explain(toxic: np.ndarray, documents: np.ndarray, words: np.ndarray, size: int) -> set[int]:
    """The fewest suspects that explain the toxic documents, each twice if it can be. Each
    in turn explains most of what is left, less three times the clean documents it stands in."""
    pairs = np.unique(np.column_stack([documents, words]), axis=0)
    clean = np.bincount(pairs[~toxic[pairs[:, 0]], 1], minlength=size)
    left, chosen = pairs[toxic[pairs[:, 0]]], set()
    explained = np.zeros(len(toxic), int)
    least = max(2, 0.004 * toxic.sum())
    while len(left):
        gain = np.bincount(left[:, 1], minlength=size) - 3 * clean
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.add(best)
        explained[left[left[:, 1] == best, 0]] += 1
        left = left[(explained[left[:, 0]] < 2) & (left[:, 1] != best)]
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` and their ``toxic`` (0 or 1) in ``labels``.

    With more than ``sample_rows`` labels, about that many are used, chosen by a hash of
    ``doc_id``. None if no word tells toxic documents from others.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("toxic", "text").distinct().repartition(2 * docs.sparkSession.sparkContext.defaultParallelism)
    texts = save(texts, "toxicity_sample")  # read four times

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = defaultdict(Counter)
            for toxic, text in rows(batch):
                documents[toxic].update(set(WORDS.findall(text.lower())))
            for toxic, words in documents.items():
                columns = [pa.array([toxic] * len(words), pa.int32()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())]
                yield batch_of(columns, ["toxic", "word", "n"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    seen = texts.mapInArrow(distinct, "toxic int, word string, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    ratio = F.log((F.col("bad") + 0.5) / sizes[1]) - F.log((F.col("good") + 0.5) / sizes[0])
    suspects = seen.where((F.col("bad") >= 2) & (ratio > 1)).select("word").orderBy("word")
    numbers = {r["word"]: i for i, r in enumerate(suspects.collect())}

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[numbers[w] for w in set(WORDS.findall(text.lower())) if w in numbers] for _, text in rows(batch)]
            yield batch_of([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "words"])

    found = texts.mapInArrow(suspected, "toxic int, words array<int>").toArrow().combine_chunks()
    words = found["words"].combine_chunks()
    documents = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    chosen = _explain(found["toxic"].to_numpy() == 1, documents, words.flatten().to_numpy(), len(numbers))
    if not chosen:
        return None
    names = list(numbers)
    toxic_words = {names[i]: place + 1 for place, i in enumerate(sorted(chosen))}

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = Counter()
            for toxic, text in rows(batch):
                words = [0] * AROUND + [toxic_words.get(w, 0) for w in WORDS.findall(text.lower())] + [0] * AROUND
                hits = np.flatnonzero(words).tolist()
                around.update([(toxic, *words[i - AROUND : i + AROUND + 1]) for i in hits] or [(toxic, *[0] * (2 * AROUND + 1))])
            columns = [pa.array([k[0] for k in around], pa.int32()), pa.array([k[1:] for k in around], pa.list_(pa.int32()))]
            yield batch_of([*columns, pa.array(list(around.values()), pa.int64())], ["toxic", "around", "n"])

    merged = texts.mapInArrow(chains, "toxic int, around array<int>, n long").groupBy("toxic", "around").agg(F.sum("n").alias("n"))
    found = merged.orderBy("toxic", "around").toArrow()
    windows = found["around"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * AROUND + 1)
    truth = (windows > 0) & (found["toxic"].to_numpy() == 1)[:, None]
    emit, step = _fit(windows, truth.astype(int), found["n"].to_numpy(), len(toxic_words) + 1)
    return ToxicityModel(toxic_words, emit, step)


def tag_toxicity(docs: DataFrame, model: ToxicityModel | None, beside: str | None = None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` of every row of ``docs``.

    With ``beside`` the rows of ``docs`` themselves, with the last two in a column of that name.

    Spans are the words more likely toxic than not: where each starts and ends in the text,
    in characters, and its probability. Null and empty texts, and all texts if there is no
    model, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
        for batch in batches:
            scores, spans = [], []
            for text in batch.column(1).to_pylist():
                words = WORDS.findall(text.lower()) if text and model else []
                hits = [(i, model.suspects[w]) for i, w in enumerate(words) if w in model.suspects]
                own = []
                score = 0.0
                if hits:
                    at, ids = np.array(hits).T
                    likely = model.marginals(at, ids, len(words))
                    score = float(1 - np.prod(1 - likely))
                    if likely.max() >= 0.5:
                        # Lower-casing can change a text's length, so places come from the text itself.
                        places = [m.span() for m in WORDS.finditer(text)]
                        for i, p in zip(at.tolist(), likely.tolist()):
                            if p >= 0.5 and i < len(places):
                                own.append({"start": places[i][0], "end": places[i][1], "probability": p})
                scores.append(min(1.0, max(0.0, score)))
                spans.append(own)
            yield batch_of([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"])

    schema = "score double, spans array<struct<start:long,end:long,probability:double>>"
    if beside:
        return docs.withColumn(beside, said_of_text(tag, schema))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, f"doc_id long, {schema}")
