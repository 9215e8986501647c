"""A quality classifier trained by co-training on two views of a document.

One view is the text (hashed byte trigrams), the other what a crawler knows
about the page: source, language, size and layout.  Each view has a logistic
regression.  In every round each one scores all unlabelled documents and hands
those it is surest of to the other, which learns from them.  Held-out labels then calibrate the
two scores and weigh them into one probability, which all documents get.  Both
classes count alike throughout, so a class that is rare among the labels is not
drowned by the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.grams import hashed_trigrams
from dockline.sources.tables import read_table

TEXT_FEATURES = 1 << 10
NAME_FEATURES = 64
# Bound of the labelled training sample, in documents; each class fills up to half of it.
LABELLED = 6000
ROUNDS = 4
# Pseudo-labels per class and round that a view hands over, and how sure it must be.
HANDED_OVER = 200
SURE = 0.95
KEEP_FROM = 0.5


def text_view(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, and how much the words repeat."""
    grams, words = hashed_trigrams(text, TEXT_FEATURES), (text or "").split()
    doubled = sum(map(eq, words, words[1:]))
    repeats = np.array([len(set(words)), doubled]) / max(1, len(words))
    return np.concatenate([np.sqrt(grams / max(1, grams.sum())), repeats, repeats > (0, 0.3)]).astype(np.float32)


def page_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Hashed source and language, size, and layout: lines, words per line, word length, repeated lines."""
    text = text or ""
    names = np.zeros(NAME_FEATURES, np.float32)
    for name in (f"source {source}", f"lang {lang}"):
        names[crc32(name.encode("utf-8", "surrogatepass")) % NAME_FEATURES] = 1
    lines, words = text.split("\n"), text.count(" ") + text.count("\n") + 1
    layout = [np.log1p(len(text)) / 10, np.log1p(len(lines)) / 5, np.log1p(words / len(lines)) / 5, min(len(text) / words, 20) / 10,
              1 - len(set(lines)) / len(lines)]
    return np.concatenate([names, np.array(layout, np.float32)])


@dataclass
class Logistic:
    """A logistic regression on standardized features, by accelerated gradient descent."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.hstack([(x - mean) / scale, np.ones((len(x), 1), np.float32)]).astype(np.float32)
        weight = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum())).astype(np.float32)
        probe = np.ones(z.shape[1], np.float32)
        for _ in range(10):
            probe = z.T @ (weight * (z @ probe))
            size = float(np.linalg.norm(probe))
            probe /= size
        rate, w, ahead = 1 / (size / 4 + penalty), np.zeros(z.shape[1], np.float32), np.zeros(z.shape[1], np.float32)
        for step in range(steps):
            new = ahead - rate * (z.T @ (weight * (_sigmoid(z @ ahead) - y)) + penalty * ahead)
            ahead, w = new + step / (step + 3) * (new - w), new
        return cls(mean, scale, w[:-1], float(w[-1]))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -15, 15)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """The two views and the regression that joins their calibrated scores."""

    text: Logistic
    page: Logistic
    both: Logistic

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        return _sigmoid(self.both.logit(np.stack([self.text.logit(text), self.page.logit(page)], axis=1)))


# What one view hands over: for each document its two views, and whether it is good.
Guesses = dict[int, tuple[np.ndarray, np.ndarray, bool]]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, surest: Callable[[list[Logistic], int], tuple[Guesses, Guesses]],
             rounds: int = ROUNDS) -> QualityModel:
    """Train on labelled rows (1 or 0) and on what the views hand over.

    ``surest`` takes the two models and a number, and returns the documents that
    each is surest of, at most that many per class.  Every fifth labelled row of
    each class is held out for calibration.  The only row of a class serves both
    purposes.
    """
    classes = [np.nonzero(labels == label)[0] for label in (0, 1)]
    held = np.concatenate([own[::5] for own in classes])
    taught = np.concatenate([own if len(own) == 1 else np.setdiff1d(own, own[::5]) for own in classes])
    guesses: tuple[Guesses, Guesses] = ({}, {})
    models: list[Logistic] = []
    for turn in range(rounds + 1):
        models = []
        for number, own in enumerate(guesses):
            x = np.stack([*views[number][taught], *(guess[number] for guess in own.values())])
            models.append(Logistic.fit(x, np.array([*(labels[taught] == 1), *(guess[2] for guess in own.values())], bool)))
        if turn < rounds:
            from_text, from_page = surest(models, HANDED_OVER * (turn + 1))
            guesses[0].update(from_page)
            guesses[1].update(from_text)
    logits = np.stack([model.logit(view[held]) for model, view in zip(models, views)], axis=1)
    return QualityModel(*models, Logistic.fit(logits, labels[held] == 1))


def known_labels(labels: DataFrame) -> DataFrame:
    """One ``label`` per ``doc_id``: 1 for good, 0 for junk, and junk where labels disagree."""
    return labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled documents: ``doc_id``, ``text``, ``source``, ``lang``, ``label``.

    Labels are drawn per class, so a rare class is there with all it has.  The
    rows with the smallest hashes of their ids are taken, so reruns agree.
    """
    known = known_labels(labels).join(documents.select("doc_id"), "doc_id", "left_semi")
    good, junk = (known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED // 2) for label in (1, 0))
    return _chosen(documents, good.union(junk))


def _chosen(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents of a short list of ids, once each, with the list's other columns."""
    return (documents.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen.withColumnRenamed("doc_id", "chosen_id")), F.col("doc_id") == F.col("chosen_id"))
            .drop("chosen_id").dropDuplicates(["doc_id"]))


def _views(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return (np.stack([text_view(t) for t in frame["text"]]),
            np.stack([page_view(s, lang, t) for s, lang, t in zip(frame["source"], frame["lang"], frame["text"])]))


def _features(rows: DataFrame) -> pd.DataFrame:
    """Both views of a bounded number of documents, brought to the driver in the order of their ids."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                text, page = _views(batch)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "text": [row.tobytes() for row in text], "page": [row.tobytes() for row in page]})

    found = rows.mapInPandas(compute, "doc_id long, label int, text binary, page binary").toPandas().sort_values("doc_id")
    return found.assign(**{name: [np.frombuffer(x, np.float32) for x in found[name]] for name in ("text", "page")})


def surest_documents(documents: DataFrame, labels: DataFrame, models: list[Logistic], count: int) -> DataFrame:
    """The unlabelled documents that each view is surest of: ``view`` (0 text, 1 page), ``label``, ``doc_id``.

    All documents are scored.  Up to ``count`` of each view and class come back.
    """
    @F.pandas_udf("struct<text:double,page:double>")
    def chances(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = pd.concat(batch, axis=1, keys=["text", "source", "lang"])
            parts = [[_sigmoid(model.logit(x)) for model, x in zip(models, _views(frame[i:i + 1000]))] for i in range(0, len(frame), 1000)]
            yield pd.DataFrame(np.hstack(parts).T if parts else np.zeros((0, 2)), columns=["text", "page"])

    scored = documents.where("doc_id is not null").select("doc_id", chances("text", "source", "lang").alias("chance"))
    unknown = scored.join(known_labels(labels), "doc_id", "left_anti")
    guesses = F.array(*[F.struct(F.lit(view).alias("view"), F.lit(label).alias("label"), (chance if label else 1 - chance).alias("sure"))
                        for view, chance in enumerate((F.col("chance.text"), F.col("chance.page"))) for label in (0, 1)])
    place = F.row_number().over(Window.partitionBy("view", "label").orderBy(F.desc("sure"), F.xxhash64("doc_id"), "doc_id"))
    sure = unknown.select("doc_id", F.inline(guesses)).where(F.col("sure") >= SURE)
    return sure.withColumn("place", place).where(F.col("place") <= count).select("view", "label", "doc_id")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on labelled and unlabelled documents; None if no document is labelled good, or none junk."""
    rows = _features(training_rows(documents, labels))
    if not {0, 1} <= set(rows["label"]):
        return None
    spark = documents.sparkSession

    def surest(models: list[Logistic], count: int) -> tuple[Guesses, Guesses]:
        picked = surest_documents(documents, labels, models, count).toPandas()
        ids = spark.createDataFrame([(int(doc_id), 0) for doc_id in sorted(set(picked["doc_id"]))], "doc_id long, label int")
        views = {row.doc_id: (row.text, row.page) for row in _features(_chosen(documents, ids)).itertuples()}
        handed: tuple[Guesses, Guesses] = ({}, {})
        for row in picked.sort_values(["view", "label", "doc_id"]).itertuples():
            handed[row.view][row.doc_id] = (*views[row.doc_id], row.label == 1)
        return handed

    return co_train((np.stack(rows["text"]), np.stack(rows["page"])), rows["label"].to_numpy(), surest)


def quality_column(model: QualityModel | None, text: Column, source: Column, lang: Column) -> Column:
    """Probability that a document is good; 1 without a model."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sources, langs in batches:
            parts = [pd.DataFrame({"text": texts[i:i + 1000], "source": sources[i:i + 1000], "lang": langs[i:i + 1000]}) for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate([model.score(*_views(part)) for part in parts]) if parts else [], dtype="float64")

    return score(text, source, lang)


def classify_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score`` and ``kept`` (score of 0.5 or more).

    One row per input row.  Null texts count as empty, null sources and
    languages as names of their own.  Unless both classes have labels, everything is kept.
    """
    model = train_quality_model(documents, labels)
    return (documents.select("doc_id", quality_column(model, F.col("text"), F.col("source"), F.col("lang")).alias("score"))
            .select("doc_id", "score", (F.col("score") >= KEEP_FROM).alias("kept")))


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents of a folder of tables."""
    return classify_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
