"""Toxic documents and the sentences that make them so.

Only whole documents carry labels, so sentences are learned as instances of a
bag: a document is toxic unless every sentence in it is clean, which makes its
score the noisy-or of its sentence scores, 1 - prod(1 - p).  The gradient of
that score puts the blame on the few sentences that explain a toxic label, and
the trained model then points at them.

A sentence is described by its words and word beginnings only, hashed into a
fixed number of weights.  Training reads a bounded, repeatable sample of
labelled documents; scoring reads every whole text in bounded blocks.

Nulls and odd input: a null, empty or wordless text has no sentence and scores
0; repeated rows are scored one by one; rows with a null label are not learned
from; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import bounded_sample
from emporium.llm.text_blocks import RangeHasher, TextBlock, merged, text_blocks, word_ranges

MAX_TRAINING_DOCUMENTS, MAX_TRAINING_BYTES = 12_000, 64 << 20
WEIGHT_BITS = 18
BEGINNINGS = (4, 5, 6, 7, 8)
EPOCHS = 40
MIN_DOCUMENTS = 5
MIN_SURPRISE = 4.0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_A_LETTER = np.array([not (b >= 128 or 65 <= b <= 90 or 97 <= b <= 122) for b in range(256)])
_SENTENCE_END = np.array([chr(b) in ".!?\n" for b in range(256)])
SCHEMA = "score double, sentences array<struct<start:int,end:int,score:double>>"


@dataclass
class _Sentences:
    """Sentences with a word, in text order; `features` holds `per_word` slots for every word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    of_word: np.ndarray
    features: np.ndarray


def _sentences(block: TextBlock) -> _Sentences:
    lowered = TextBlock(block.first, _LOWER[block.data], block.bounds)
    start, end, words = word_ranges(lowered, _NOT_A_LETTER)
    hasher = RangeHasher(lowered.data)
    hashes = [hasher.of(start, end)]
    for length in BEGINNINGS:
        hashes.append(hasher.of(start, np.minimum(start + length, end)) + np.uint64(length))
    features = (np.stack(hashes, axis=1) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)

    breaks = merged(len(block.data), np.flatnonzero(_SENTENCE_END[block.data]) + 1, block.bounds)
    sentence = np.searchsorted(breaks, start, "right") - 1
    present, of_word = np.unique(sentence, return_inverse=True)
    text = np.repeat(np.arange(block.n_texts), np.diff(words))
    first = np.searchsorted(of_word, np.arange(len(present)))
    return _Sentences(breaks[present], breaks[np.minimum(present + 1, len(breaks) - 1)], text[first], of_word, features)


@dataclass
class NoisyOr:
    """Weights of word features and a bias; a sentence's score is the logistic of their sum."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, s: _Sentences) -> np.ndarray:
        word = self.weights[s.features].sum(axis=1)
        total = np.bincount(s.of_word, word, len(s.start)) + self.bias
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _clean(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Chance that no sentence of a text is toxic."""
    return np.exp(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), n_texts))


def _telling(blocks: list[tuple[int, int, _Sentences]], toxic: np.ndarray) -> np.ndarray:
    """Features whose share of toxic documents lies too far from the average for chance."""
    size = 1 << WEIGHT_BITS
    among_toxic, among_all = np.zeros(size), np.zeros(size)
    for first, _, s in blocks:
        pairs = np.unique((s.text[s.of_word].astype(np.int64)[:, None] << WEIGHT_BITS) + s.features)
        text, feature = pairs >> WEIGHT_BITS, pairs & (size - 1)
        among_all += np.bincount(feature, minlength=size)
        among_toxic += np.bincount(feature, toxic[first + text], size)
    share = toxic.mean()
    surprise = np.abs(among_toxic - share * among_all) / np.sqrt(np.maximum(among_all, 1) * share * (1 - share))
    return (among_all >= MIN_DOCUMENTS) & (surprise >= MIN_SURPRISE)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS, step: float = 0.2) -> NoisyOr:
    """Fit by adaptive gradient steps on blocks of documents, in a fixed order.

    Only features that tell the labels apart get a weight: with one label for
    hundreds of words, any rare word could otherwise explain a document.
    """
    model = NoisyOr(np.zeros(1 << WEIGHT_BITS), -4.0)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        model.bias = -np.inf
        return model
    blocks = [(b.first, b.n_texts, _sentences(b)) for b in text_blocks(texts, 1 << 18)]
    telling = np.flatnonzero(_telling(blocks, toxic))
    place = np.full(1 << WEIGHT_BITS, -1)
    place[telling] = np.arange(len(telling))
    weights, seen, bias_seen = np.zeros(len(telling)), np.full(len(telling), 1e-6), 1e-6
    sparse = []
    for first, n, s in blocks:
        slot = place[s.features]
        word, column = np.nonzero(slot >= 0)
        sparse.append((toxic[first : first + n], s.text, s.of_word[word], slot[word, column]))
    for _ in range(epochs):
        for label, text, sentence, feature in sparse:
            p = _logistic(np.bincount(sentence, weights[feature], len(text)) + model.bias)
            clean = _clean(p, text, len(label))
            blame = np.where(label > 0, -clean / np.maximum(1 - clean, 1e-6), 1.0)
            slope = blame[text] * p
            gradient = np.bincount(feature, slope[sentence], len(telling))
            seen += gradient**2
            bias_seen += slope.sum() ** 2
            weights -= step * gradient / np.sqrt(seen)
            model.bias -= step * slope.sum() / np.sqrt(bias_seen)
    model.weights[telling] = weights
    return model


def train_on(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> NoisyOr:
    """Train on at most `max_documents` documents that `labels` (doc_id, toxic) covers.

    The sample is the documents whose ids hash lowest, in that order until
    `MAX_TRAINING_BYTES` of whole texts are read, so a rerun learns the same
    model.  One task reads it and fits the model; only weights reach the driver.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(labels, "doc_id", max_documents)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, room = [], [], MAX_TRAINING_BYTES
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            fitting = batch.slice(0, int(np.searchsorted(sizes, room, "right")))
            texts.append(fitting.column("text"))
            toxic.append(fitting.column("toxic").to_numpy().astype(float))
            room -= int(sizes[-1]) if len(sizes) else 0
            if room <= 0:
                break
        model = train(pa.chunked_array(texts, pa.string()).combine_chunks(), np.concatenate([np.zeros(0), *toxic]))
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.bias]), pa.array([used.tolist()], pa.list_(pa.int64())), pa.array([model.weights[used].tolist()], pa.list_(pa.float64()))],
            ["bias", "features", "weights"],
        )

    fitted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .select("text", "toxic")
        .mapInArrow(fit, "bias double, features array<bigint>, weights array<double>")
        .first()
    )
    weights = np.zeros(1 << WEIGHT_BITS)
    weights[np.array(fitted.features, np.int64)] = fitted.weights
    return NoisyOr(weights, fitted.bias)


def score_documents(
    documents: DataFrame, model: NoisyOr, blame_from: float = 0.5, carried: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, `score` and the `sentences` scoring at least `blame_from`, in text order.

    A sentence's start and end count characters from 0, end exclusive.
    `carried` columns of the documents come along, after doc_id.
    """
    names = ["doc_id", *carried]
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        for batch in batches:
            for block in text_blocks(batch.column(len(names))):
                s = _sentences(block)
                p = fitted.sentence_scores(s)
                clean = _clean(p, s.text, block.n_texts)
                bad = np.flatnonzero(p >= blame_from)
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                origin = characters[block.bounds[s.text[bad]]]
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array((characters[s.start[bad]] - origin).astype(np.int32)),
                        pa.array((characters[s.end[bad]] - origin).astype(np.int32)),
                        pa.array(p[bad]),
                    ],
                    ["start", "end", "score"],
                )
                bounds = np.searchsorted(s.text[bad], np.arange(block.n_texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(block.first, block.n_texts) for i in range(len(names))),
                        pa.array(np.clip(1 - clean, 0, 1)),
                        pa.ListArray.from_arrays(pa.array(bounds), spans),
                    ],
                    [*names, "score", "sentences"],
                )

    fields = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in names)
    return documents.select(*names, F.col("text").alias("scored_text")).mapInArrow(score, f"{fields}, {SCHEMA}")
