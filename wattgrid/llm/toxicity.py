"""Toxicity by multiple-instance learning: sentences are scored, though only documents are labelled.

Each sentence has a probability from a logistic model over its words. A document is toxic
if any of its sentences is, so its score joins them by noisy-or: one minus the product of
the sentences' chances of being clean. Training pushes the error of the document's label
down to the sentences, which is why the model can then point at the offending ones.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents and ``MAX_WORDS`` words,
so the driver holds little for any input; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, encoded_texts, fold, read_documents
from wattgrid.llm.words import LETTER_OR_DIGIT, find_words

SAMPLE_ROWS = 20_000
MAX_WORDS = 2_000
MIN_TOXIC_TEXTS = 3
MIN_DEVIATION = 4.0
TOXIC_FROM = 0.3

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their weights, and the log odds of a sentence without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the sentence of each word, and the positions that end sentences."""
    words = find_words(text, LETTER_OR_DIGIT)
    ends = np.flatnonzero(_ENDS_SENTENCE[np.frombuffer(text or b"", dtype=np.uint8)])
    return words.hashes, np.searchsorted(ends, words.starts), ends


def _distinct_words(texts: Iterable[bytes | None]) -> dict[str, list]:
    return {"words": [np.unique(_sentences(text)[0]).view(np.int64) for text in texts]}


def fit_noisy_or(toxic: np.ndarray, doc: np.ndarray, cells: np.ndarray, word: np.ndarray, plain: np.ndarray,
                 n_words: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the words and the bias, by gradient steps on the documents' likelihood.

    ``doc`` is the document of every sentence that has a known word; ``cells`` and ``word``
    pair sentences with their words; ``plain`` counts each document's other sentences.
    """
    theta, slope, square = np.zeros(n_words + 1), np.zeros(n_words + 1), np.zeros(n_words + 1)
    theta[-1] = -6.0
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(cells, theta[word], minlength=len(doc))
        log_clean = -np.bincount(doc, np.logaddexp(0, z), minlength=len(toxic)) - plain * np.logaddexp(0, theta[-1])
        clean = np.exp(np.minimum(log_clean, -1e-9))
        pull = np.where(toxic, -clean / (1 - clean), 1.0)
        by_sentence = pull[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(word, by_sentence[cells], minlength=n_words) + 0.02 * theta[:-1],
                             by_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-theta[-1])))
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to labelled documents (``doc_id``, ``toxic`` 0 or 1; null labels are left out).

    Words are candidates when clearly more of the texts holding them are toxic than overall.
    Without toxic examples no word is known and every score is close to 0.
    """
    sample = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("n") * F.lit(float(rate))
    chosen = (add_text_columns(texts, _distinct_words, "words array<long>")
              .select("toxic", F.explode("words").alias("word"))
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
              .withColumn("deviation", (F.col("n_toxic") - expected) / F.sqrt(expected))
              .where((F.col("n_toxic") >= MIN_TOXIC_TEXTS) & (F.col("deviation") >= MIN_DEVIATION))
              .orderBy(F.desc("deviation"), "word").limit(MAX_WORDS))
    words = np.sort(np.array([r["word"] for r in chosen.collect()], dtype=np.int64).view(np.uint64))
    if not len(words):
        return ToxicityModel(words, np.zeros(0), -12.0)

    def known_words(batch: Iterable[bytes | None]) -> dict[str, list]:
        found: dict[str, list] = {"n_sentences": [], "sentences": [], "known": []}
        for text in batch:
            hashes, sentence, _ = _sentences(text)
            kept = np.isin(hashes, words)
            found["n_sentences"].append(len(np.unique(sentence)))
            found["sentences"].append(sentence[kept])
            found["known"].append(np.searchsorted(words, hashes[kept]))
        return found

    rows = add_text_columns(texts, known_words, "n_sentences int, sentences array<int>, known array<int>").collect()
    toxic = np.array([r["toxic"] for r in rows]) > 0
    cells = np.array([(d, s, w) for d, r in enumerate(rows) for s, w in zip(r["sentences"], r["known"], strict=True)],
                     dtype=np.int64).reshape(-1, 3)
    cells = np.unique(cells, axis=0)
    sentences, cell = np.unique(cells[:, :2], axis=0, return_inverse=True)
    plain = np.array([r["n_sentences"] for r in rows]) - np.bincount(sentences[:, 0], minlength=len(rows))
    return ToxicityModel(words, *fit_noisy_or(toxic, sentences[:, 0], cell.ravel(), cells[:, 2], plain, len(words)))


def score_text(model: ToxicityModel, text: bytes | None) -> tuple[float, list[str]]:
    """A text's toxicity, and the sentences that are toxic on their own; no words score 0."""
    hashes, sentence, ends = _sentences(text)
    if not len(hashes):
        return 0.0, []
    at = np.searchsorted(model.words, hashes)
    known = np.zeros(len(hashes), dtype=bool)
    if len(model.words):
        known = model.words[np.minimum(at, len(model.words) - 1)] == hashes
    cells = np.unique(np.stack([sentence[known], at[known]]), axis=1)
    hit, cell = np.unique(cells[0], return_inverse=True)
    z = model.bias + np.bincount(cell, model.weights[cells[1]], minlength=len(hit))
    plain = 1 + np.count_nonzero(np.diff(sentence)) - len(hit)
    log_clean = -np.logaddexp(0, z).sum() - plain * np.logaddexp(0, model.bias)
    bounds = np.concatenate([[0], ends + 1, [len(text)]])
    offending = [text[bounds[s]:bounds[s + 1]].decode(errors="replace").strip()
                 for s in hit[z >= np.log(TOXIC_FROM / (1 - TOXIC_FROM))]]
    return float(-np.expm1(log_clean)), offending


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document.

    Takes ``text`` and passes ``doc_id`` on; other columns are ignored. Returns a row for
    every row with ``score`` (0 to 1), ``predicted`` (1 from ``TOXIC_FROM`` on) and the
    ``offending`` sentences. Null and empty texts score 0 and repeated rows score alike.
    """
    def compute(texts: Iterable[bytes | None]) -> dict[str, list]:
        scored = [score_text(model, text) for text in texts]
        return {"score": [s for s, _ in scored], "predicted": [int(s >= TOXIC_FROM) for s, _ in scored],
                "offending": [o for _, o in scored]}

    return add_text_columns(docs.select("doc_id", "text"), compute,
                            "score double, predicted int, offending array<string>")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` isn't predicted toxic."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_text(model, text)[0] for text in encoded_texts(batch.column("text"))]
            yield batch.filter(pa.array([score < TOXIC_FROM for score in scores], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every landed document; a fixed quarter of the labels is held out of training."""
    docs = read_documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted", "offending")
