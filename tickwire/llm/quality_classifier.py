"""Score documents by two classifiers that teach each other.

One classifier reads what a text says, the other how its page looks: host, language, length,
lines and the mix of characters. In each round either one scores every unlabelled document and
passes on those that it is surest of, and the other learns from them. A last, small model is
fitted on labelled documents that neither has seen; it calibrates both views and combines them.

Texts become numbered features once, in Spark's tasks. Fitting takes at most ``MAX_LABELLED``
labelled documents and what the rounds pass on, as features, on one machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwire.llm.staging import discard, stage

MAX_LABELLED = 6000
ROUNDS = 3
# Of either label, how many documents a view labels for the other in a round, and how sure it
# must be. One view cannot see all that the other does, so few are passed on.
PICKED, SURE = 40, 0.95
HELD_OUT = 4  # every fourth labelled document

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_DIGITS, _MARKS = b"0123456789", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"
_SHAPES, _NAMES, _WORDS = 8, 256, 1 << 18
_FEATURES = "words array<int>, page array<int>, page_values array<float>"
_SEEN = pa.schema([("words", pa.list_(pa.int32())), ("page", pa.list_(pa.int32())), ("page_values", pa.list_(pa.float32()))])
_TAUGHT = pa.schema([("copy", pa.int64()), ("pupil", pa.int32()), ("good", pa.float64()), *_SEEN])


@dataclass
class Rows:
    """Sparse rows of numbered features."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, features: pa.ListArray, values: pa.ListArray | None = None) -> Rows:
        """From a column of feature numbers; each has value 1 unless values are given."""
        numbers = features.flatten().to_numpy(zero_copy_only=False)
        return cls(numbers, np.ones(len(numbers)) if values is None else
                   values.flatten().to_numpy(zero_copy_only=False).astype(float),
                   features.value_lengths().to_numpy(zero_copy_only=False))

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, chosen: np.ndarray) -> Rows:
        on = np.isin(self.owners(), np.flatnonzero(chosen))
        return Rows(self.features[on], self.values[on], self.sizes[chosen])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Logistic:
    """Logistic regression with a quadratic penalty, fitted by Adam on all rows at once."""

    def __init__(self, size: int, penalty: float):
        self.weights, self.penalty = np.zeros(size + 1), penalty  # the last one is the constant

    def margin(self, rows: Rows) -> np.ndarray:
        return self.weights[-1] + np.bincount(
            rows.owners(), self.weights[rows.features] * rows.values, len(rows.sizes))

    def fit_telling(self, rows: Rows, labels: np.ndarray) -> Logistic:
        """Fit with each feature scaled by how much more often one label has it than the other,
        so that rare words without a tendency carry no weight."""
        size, owners = len(self.weights) - 1, rows.owners()
        good = np.bincount(rows.features, labels[owners], size) + 1
        bad = np.bincount(rows.features, 1 - labels[owners], size) + 1
        telling = np.log(good / (labels.sum() + 2)) - np.log(bad / ((1 - labels).sum() + 2))
        telling[good + bad < 5] = 0  # seen less than three times
        self.weights[:] = 0
        self.fit(Rows(rows.features, rows.values * telling[rows.features], rows.sizes), labels)
        self.weights[:-1] *= telling
        return self

    def fit(self, rows: Rows, labels: np.ndarray, steps: int = 150, rate: float = 0.05) -> Logistic:
        # Only features that occur get a weight, so the steps run over those alone.
        used, features = np.unique(rows.features, return_inverse=True)
        weights, owners = np.append(self.weights[used], self.weights[-1]), rows.owners()
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            margin = weights[-1] + np.bincount(owners, weights[features] * rows.values, len(labels))
            error = (_sigmoid(margin) - labels) / len(labels)
            slope = np.append(np.bincount(features, error[owners] * rows.values, len(used)), error.sum())
            slope[:-1] += self.penalty * weights[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.weights[used], self.weights[-1] = weights[:-1], weights[-1]
        return self


def _shape(text: str, host: str | None, lang: str | None) -> tuple[list[int], list[float]]:
    """What the page looks like, and hashed names of its host and language."""
    data = text.encode("utf-8", "replace")
    size, lines = len(data) + 1, text.count("\n") + 1
    share = lambda chars: 1 - len(data.translate(None, chars)) / max(1, len(data))
    values = [np.log(size) / 10, np.log(lines) / 5, np.log(size / lines) / 5, share(_UPPER), share(_LOWER),
              10 * share(_DIGITS), share(_MARKS) * 4, share(b" \t\r\n") * 4]
    names = [_SHAPES + sum(f"{kind}:{name}".encode()) * 31 % _NAMES for kind, name in (("host", host), ("lang", lang))]
    return [*range(_SHAPES), *dict.fromkeys(names)], [*values, *[0.3] * len(set(names))]


def _words(text: str) -> list[int]:
    """Hashed numbers of the text's distinct words and runs of marks."""
    return list({crc32(word.encode("utf-8", "replace")) % _WORDS for word in set(_TOKEN.findall(text.lower()))})


def describe(texts: pd.Series, hosts: pd.Series, langs: pd.Series) -> pd.DataFrame:
    """The features of documents for both views."""
    pages = [_shape(*page) for page in zip(texts, hosts, langs)]
    return pd.DataFrame({"words": [_words(text) for text in texts], "page": [names for names, _ in pages],
                         "page_values": [values for _, values in pages]})


def _rows(features: pa.Table | pa.RecordBatch) -> tuple[Rows, Rows]:
    """What the text view and the page view see."""
    words, page, values = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                           for c in map(features.column, ("words", "page", "page_values")))
    return Rows.of(words), Rows.of(page, values)


class QualityModel:
    """Both views and what combines them."""

    def __init__(self) -> None:
        self.views = Logistic(_WORDS, 1e-4), Logistic(_SHAPES + _NAMES, 1e-4)
        self.joint = Logistic(2, 1e-3)

    def learn(self, rows: tuple[Rows, Rows], labels: tuple[np.ndarray, np.ndarray]) -> None:
        """Fit each view on the rows that have a label for it."""
        for fit, own, target in zip((self.views[0].fit_telling, self.views[1].fit), rows, labels):
            on = ~np.isnan(target)
            fit(own.take(on), target[on])

    def calibrate(self, rows: tuple[Rows, Rows], labels: np.ndarray) -> None:
        self.joint.fit(_pair([view.margin(own) for view, own in zip(self.views, rows)]), labels, steps=400)

    def scores(self, rows: tuple[Rows, Rows]) -> np.ndarray:
        """Of each document: by its text, by its page, and by both."""
        margins = [view.margin(own) for view, own in zip(self.views, rows)]
        return np.column_stack([*map(_sigmoid, margins), _sigmoid(self.joint.margin(_pair(margins)))])


def _pair(margins: list[np.ndarray]) -> Rows:
    values = np.clip(np.column_stack(margins), -20, 20) / 4
    return Rows(np.tile([0, 1], len(values)), values.reshape(-1), np.full(len(values), 2))


def unlabelled_scores(described: DataFrame, known: DataFrame, model: QualityModel) -> DataFrame:
    """What each view says of every ``copy`` among the documents whose ``id`` is not ``known``.

    Labelled documents are left out after scoring, so that scores are shuffled and not features.
    """
    shared = described.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_text, by_page, _ = shared.value.scores(_rows(batch)).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keys), pa.array(by_text), pa.array(by_page)], [*keys, "by_text", "by_page"])

    keys = ["id", "copy", "host_copy"]
    schema = StructType([*(described.schema[name] for name in keys), *(StructField(by, DoubleType()) for by in ("by_text", "by_page"))])
    return (described.mapInArrow(score, schema).join(known.select("id"), "id", "left_anti")
            .groupBy("copy").agg(F.min(F.struct("host_copy", "by_text", "by_page")).alias("first")).select("copy", "first.*"))


def surest(described: DataFrame, known: DataFrame, model: QualityModel, taught: pa.Table | None) -> pa.Table:
    """The documents that either view is surest of, out of all whose ``id`` is not ``known``.

    Returns their ``copy`` and features with the ``pupil``, the view that is to learn them, and
    the label as ``good``. Equal texts count as one document. A pupil learns each only once.
    """
    scored = unlabelled_scores(described, known, model)
    choices = F.array(*(F.struct(F.lit(pupil).alias("pupil"), F.lit(good).alias("good"),
                                 (F.col(by) if good else 1 - F.col(by)).alias("chance"))
                        for pupil, by in ((0, "by_page"), (1, "by_text")) for good in (0.0, 1.0)))
    sure = scored.select("copy", "host_copy", F.inline(choices)).where(F.col("chance") > SURE)
    for pupil in (0, 1) if taught else ():
        learnt = [row["copy"] for row in taught.select(["copy", "pupil"]).to_pylist() if row["pupil"] == pupil]
        sure = sure.where((F.col("pupil") != pupil) | ~F.col("copy").isin(learnt))
    best = Window.partitionBy("pupil", "good").orderBy(F.desc("chance"), "copy")
    picked = sure.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PICKED).drop("place", "chance")
    picked = picked.toArrow()  # at most PICKED for each pupil and label
    features = (described.drop("id").where(F.col("copy").isin(picked["copy"].to_pylist())
                                            & F.col("host_copy").isin(picked["host_copy"].to_pylist()))
                .dropDuplicates(["copy", "host_copy"]).toArrow())
    return pa.Table.from_pandas(picked.to_pandas().merge(features.to_pandas(), on=["copy", "host_copy"]), _TAUGHT, preserve_index=False)


def co_train(labelled: pa.Table, described: DataFrame, known: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit on the features of labelled documents, with ``good``, and of all whose ``id`` is not ``known``.

    None if the labelled rows are not of both kinds.
    """
    labels = labelled["good"].to_numpy()
    if len(set(labels)) < 2:
        return None
    held_out = np.arange(1, len(labels) + 1) % HELD_OUT == 0
    seen = ~held_out
    if len(set(labels[held_out])) < 2 or len(set(labels[seen])) < 2:
        held_out = seen = np.ones(len(labels), bool)
    features = labelled.select(["words", "page", "page_values"])
    model, taught = QualityModel(), None
    for turn in range(rounds + 1):
        first = features.filter(pa.array(seen))
        if taught is None:
            rows, targets = first, (labels[seen], labels[seen])
        else:
            rows = pa.concat_tables([first, taught.select(features.column_names)], promote_options="permissive")
            pupil, good = taught["pupil"].to_numpy(), taught["good"].to_numpy()
            targets = tuple(np.append(labels[seen], np.where(pupil == view, good, np.nan)) for view in (0, 1))
        model.learn(_rows(rows), targets)
        if turn < rounds:
            news = surest(described, known, model, taught)
            taught = news if taught is None else pa.concat_tables([taught, news])
    model.calibrate(_rows(features.filter(pa.array(held_out))), labels[held_out])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  lang: str = "lang", good: str = "good", least: float = 0.5) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``score`` and ``kept``.

    Scores are the chances, from 0 to 1, that a document is good; it is kept from ``least`` on.
    A null text is scored as an empty one. Labels without an id or a value are left out. If
    they are not of both kinds there is nothing to learn: scores are null and all is kept.
    Columns of ``docs`` with these names are replaced; repeated rows are kept.
    """
    page = F.coalesce(text, F.lit("")), F.col(host), F.col(lang)
    features = F.pandas_udf(describe, _FEATURES)
    described = stage(docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(page[0]).alias("copy"), F.xxhash64(host, lang).alias("host_copy"),
        features(*page).alias("features")).select("id", "copy", "host_copy", "features.*"), "document-features")
    known = labels.select(F.col(doc_id).alias("id"), F.col(good).cast("double").alias("good")).dropna().groupBy("id").agg(
        F.min("good").alias("good"))
    chosen = known.join(described.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    labelled = described.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").toArrow()
    model = co_train(labelled, described, known)
    discard(described)
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.withColumns({"text_score": nothing, "page_score": nothing, "score": nothing, "kept": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, score double")
    def score(texts: pd.Series, hosts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = _rows(pa.RecordBatch.from_pandas(describe(texts, hosts, langs), _SEEN, preserve_index=False))
        return pd.DataFrame(shared.value.scores(rows), columns=["text_score", "page_score", "score"])

    scored = docs.withColumn("score", score(*page))
    return scored.withColumns({"text_score": F.col("score.text_score"), "page_score": F.col("score.page_score"),
                               "score": F.col("score.score"), "kept": F.col("score.score") >= least})
