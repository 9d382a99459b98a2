"""Predict toxicity labels with a chain of linear classifiers.

The labels are predicted one after another, and each model also sees the
probabilities of the labels before it. Those it is trained on come from models
that haven't seen the row, as they will when new rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leadflow.lake import read_table, stored
from leadflow.llm.tables import documents
from leadflow.llm.words import Batch, batches, mixed, odd_numbers, words_of

#: Labelled documents that the models are fitted on, chosen by hash.
FIT_DOCUMENTS = 6000
#: Leading letters that count as a word's stem.
STEM = 4
#: Terms that a model weighs, those that tell most about its label.
TERMS = 500
FOLDS = 5
#: Ridge penalty on the weights, in rows.
PENALTY = 0.5


class Model(NamedTuple):
    terms: np.ndarray    # sorted hashes
    weights: np.ndarray  # of the terms, the earlier labels' log-odds, and the constant


def distinct_terms(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every distinct word and word stem."""
    words = words_of(batch)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    stems, lengths = np.zeros(len(words.ids), np.uint64), words.ends - words.begins
    for k, factor in enumerate(odd_numbers(STEM, 3)):
        letter = batch.codes[np.minimum(words.begins + k, len(batch.codes) - 1)].astype(np.uint64)
        stems += np.where(lengths > k, (letter + np.uint64(1)) * factor, np.uint64(0))
    owner, terms = np.concatenate([owner, owner]), np.concatenate([words.ids, mixed(stems)])
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], terms[new]


def log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def predict(model: Model, owner: np.ndarray, terms: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probability per text, from its distinct terms and the earlier labels' probabilities."""
    k = len(model.terms)
    at = np.minimum(np.searchsorted(model.terms, terms), max(k - 1, 0))
    known = model.terms[at] == terms if k else np.zeros(len(terms), bool)
    total = np.bincount(owner[known], model.weights[at[known]], len(earlier))
    total = total + log_odds(earlier) @ model.weights[k:-1] + model.weights[-1]
    return np.clip(1 / (1 + np.exp(-np.clip(total, -30, 30))), 1e-4, 1 - 1e-4)


def fit_model(owner: np.ndarray, terms: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> Model:
    """Ridge logistic regression on the terms whose frequency differs most between the two labels."""
    every, number = np.unique(terms, return_inverse=True)
    seen = np.bincount(number, minlength=len(every))
    with_label = np.bincount(number, label[owner], len(every))
    expected = seen * label.mean()
    tells = np.abs(with_label - expected) / np.sqrt(expected * (1 - label.mean()) + 1)
    chosen = np.sort(np.argsort(-np.where(seen >= 3, tells, 0), kind="stable")[:TERMS])
    place = np.full(len(every), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(label), len(chosen) + earlier.shape[1] + 1))
    used = place[number] >= 0
    x[owner[used], place[number][used]] = 1
    x[:, len(chosen):-1] = log_odds(earlier)
    x[:, -1] = 1
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = x.T @ (x * np.maximum(p * (1 - p), 1e-5)[:, None]) + np.diag(penalty)
        weights += np.linalg.solve(bend, x.T @ (label - p) - penalty * weights)
    return Model(every[chosen], weights)


def fit_chain(owner: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> list[Model]:
    """A model per column of ``labels``, trained on out-of-fold probabilities of the columns before it."""
    texts = len(labels)
    fold = np.arange(texts) % FOLDS
    earlier, models = np.zeros((texts, 0)), []
    for label in labels.T:
        models.append(fit_model(owner, terms, earlier, label))
        unseen = np.zeros(texts)
        for f in range(FOLDS):
            inside = fold != f
            row, mine = np.cumsum(inside) - 1, inside[owner]
            part = fit_model(row[owner[mine]], terms[mine], earlier[inside], label[inside]) if inside.any() else models[-1]
            unseen[~inside] = predict(part, owner, terms, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
    return models


def _terms_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for batch in batches(part.column("text").to_pylist()):
            owner, terms = distinct_terms(batch)
            n = batch.last - batch.first
            ends = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("labels").slice(batch.first, n), pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64)))],
                                             ["labels", "terms"])


def _scored(models: list[Model]):
    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [np.zeros((0, len(models)))]
            for batch in batches(part.column("text").to_pylist()):
                owner, terms = distinct_terms(batch)
                earlier = np.zeros((batch.last - batch.first, 0))
                for model in models:
                    earlier = np.column_stack([earlier, predict(model, owner, terms, earlier)])
                found.append(earlier)
            keep = [i for i, c in enumerate(part.schema.names) if c != "text"]
            columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                                             [*(part.schema.names[i] for i in keep), *(f"p{k}" for k in range(len(models)))])
    return score


def label_probabilities(docs: DataFrame, labelled: DataFrame, labels: Sequence[str] = ("quality", "toxic"),
                        most: int = FIT_DOCUMENTS) -> DataFrame:
    """doc_id and the probability p_<label> of each label, for every row of ``docs``.

    ``labelled`` has doc_id and 0/1 labels. At most ``most`` labelled documents
    are used for fitting; rows that lack a text or a label aren't. A null text
    is scored as an empty one. Without labelled rows the probabilities are null.
    """
    known = labelled.dropna(subset=["doc_id", *labels]).select("doc_id", F.array(*(F.col(x).cast("double") for x in labels)).alias("labels"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "toxicity-labels")
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").select("labels", "text")
    fit = rows.mapInArrow(_terms_of, "labels array<double>, terms array<long>").toArrow().combine_chunks()
    scores = [StructField(f"p_{x}", DoubleType()) for x in labels]
    if not fit.num_rows:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(s.name) for s in scores))
    known_labels = np.array(fit.column("labels").to_pylist())
    lists = fit.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    models = fit_chain(owner, lists.flatten().to_numpy().view(np.uint64), known_labels)
    return docs.select("doc_id", "text").mapInArrow(_scored(models), StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                                                                                 *(StructField(f"p{k}", DoubleType()) for k in range(len(labels)))])) \
               .toDF("doc_id", *(s.name for s in scores))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are more likely toxic than not, with the probabilities of all labels."""
    return label_probabilities(documents(spark, root), read_table(spark, root, "labels")).where("p_toxic > 0.5")
