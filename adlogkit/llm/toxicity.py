"""Toxicity and related labels by a chain of linear classifiers.

The labels are predicted one after another.  Each model sees the text's words
and shape and the probabilities that the earlier models gave, so it can use how
labels go together.  While training, those probabilities are out-of-fold: each
document's come from models that did not learn from it, so later models see
them as unsure as they will be in use (Read et al., "Classifier chains for
multi-label classification", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.llm import textops
from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

#: Labelled documents learned from, at most about.
TRAINING_DOCUMENTS = 8_000
#: Hash buckets for words, and how many of them a model uses.
WORD_BITS, MODEL_WORDS = 18, 500
#: A word must be in this many training documents to be used.
MIN_DOCUMENTS = 5
FOLDS = 5
_SHAPE = 5


@dataclass(frozen=True)
class Link:
    """One model of the chain."""

    label: str
    words: np.ndarray  # weight of each word bucket
    dense: np.ndarray  # weights of the shape features and earlier probabilities
    bias: float
    cut: float  # probability from which the label is given


@dataclass(frozen=True)
class Chain:
    links: list[Link]
    centre: np.ndarray
    scale: np.ndarray


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, text of each word, its bucket, shape features) for slices of a column.

    The shape is the number of words, their mean length and the shares of words
    that repeat the one before, of column separators and of capitals.
    """
    for row, data, offsets in textops.slices(column):
        words, first = textops.word_hashes(data, offsets, textops.NOT_ALNUM)
        n = len(offsets) - 1
        owner = np.repeat(np.arange(n), np.diff(first))
        count = np.diff(first).astype(float)
        size = np.diff(offsets).astype(float)

        def per_text(hits: np.ndarray, starts: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(hits)))
            return np.diff(total[starts]).astype(float)

        same = np.zeros(words.size, bool)
        same[1:] = words[1:] == words[:-1]
        bytes_ = np.maximum(size, 1)
        shape = np.stack([
            np.log1p(count), size / np.maximum(count, 1), per_text(same, first) / np.maximum(count, 1),
            per_text(data == ord("|"), offsets) / bytes_, per_text((data >= 65) & (data <= 90), offsets) / bytes_,
        ], axis=1)
        yield row, owner, (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), shape


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, shapes = [], []
        for _, owner, bucket, shape in features(batch.column(0)):
            cuts = np.searchsorted(owner, np.arange(1, len(shape)))
            words.extend(textops.distinct(x).astype("<i4").tobytes() for x in np.split(bucket, cuts))
            shapes.extend(x.tobytes() for x in shape)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(words, pa.binary()), pa.array(shapes, pa.binary())], ["labels", "words", "shape"])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(owner: np.ndarray, bucket: np.ndarray, dense: np.ndarray, y: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the given rows: weights of words and dense features, and bias.

    ``owner`` and ``bucket`` list each document's distinct words.  The words
    whose presence tells most about the label (chi-squared) are used.
    """
    use = np.zeros(len(y), bool)
    use[rows] = True
    inside = use[owner]
    o, b = owner[inside], bucket[inside]
    n, positive = len(rows), y[rows].sum()
    seen = np.bincount(b, minlength=1 << WORD_BITS).astype(float)
    hits = np.bincount(b, y[o], 1 << WORD_BITS)
    rate = positive / max(n, 1)
    tells = (hits - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate) * (1 - seen / max(n, 1)), 1e-9)
    tells[seen < MIN_DOCUMENTS] = 0
    chosen = np.argsort(-tells, kind="stable")[:MODEL_WORDS]
    chosen = chosen[tells[chosen] > 0]
    place = np.full(1 << WORD_BITS, -1)
    place[chosen] = np.arange(chosen.size)
    keep = place[b] >= 0
    position = np.cumsum(use) - 1
    x = np.zeros((n, chosen.size + dense.shape[1] + 1), np.float32)
    x[position[o[keep]], place[b[keep]]] = 1
    kept = np.flatnonzero(use)
    x[:, chosen.size : -1] = dense[kept]
    x[:, -1] = 1
    target = y[kept]
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    penalty[-1] = 1e-6
    for _ in range(12):  # Newton steps
        p = _sigmoid(x @ w)
        h = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(penalty)
        step = np.linalg.solve(h, x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[chosen] = w[: chosen.size]
    return weights, w[chosen.size : -1], float(w[-1])


def _apply(model: tuple[np.ndarray, np.ndarray, float], owner: np.ndarray, bucket: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """Probabilities, given each document's distinct words."""
    weights, dense_weights, bias = model
    return _sigmoid(np.bincount(owner, weights[bucket], len(dense)) + dense @ dense_weights + bias)


def fit_chain(labels: list[str], y: np.ndarray, owner: np.ndarray, bucket: np.ndarray, shape: np.ndarray) -> Chain:
    """Fit the models in the order of ``labels``; ``y`` has one column for each."""
    centre, scale = shape.mean(0), shape.std(0) + 1e-9
    dense = (shape - centre) / scale
    fold = np.random.default_rng(1).permutation(len(y)) % FOLDS
    links = []
    for k, label in enumerate(labels):
        everything = np.arange(len(y))
        model = fit_linear(owner, bucket, dense, y[:, k], everything)
        out_of_fold = np.zeros(len(y))
        for f in range(FOLDS):
            part = fit_linear(owner, bucket, dense, y[:, k], everything[fold != f])
            out_of_fold[fold == f] = _apply(part, owner, bucket, dense)[fold == f]
        # The cut with the best F1 on documents the model did not learn from.
        order = np.argsort(-out_of_fold, kind="stable")
        right = np.cumsum(y[order, k])
        f1 = 2 * right / (np.arange(1, len(y) + 1) + max(y[:, k].sum(), 1))
        best = int(f1.argmax())
        following = out_of_fold[order[min(best + 1, len(y) - 1)]]
        links.append(Link(label, *model, float((out_of_fold[order[best]] + following) / 2)))
        dense = np.column_stack([dense, out_of_fold])
    return Chain(links, centre, scale)


def train(
    docs: DataFrame, labelled: DataFrame, labels: list[str], id_col: str = "doc_id", text_col: str = "text",
    max_documents: int = TRAINING_DOCUMENTS,
) -> Chain:
    """Fit the chain on at most about ``max_documents`` labelled documents, drawn by a hash of their id.

    Rows of ``labelled`` with a null id or label are left out, as are documents
    without text.  Without any labelled document every probability is one half.
    """
    ship_package(docs.sparkSession)
    rows = labelled.select(F.col(id_col).alias("_id"), F.array(*(F.col(c).cast("double") for c in labels)).alias("labels"))
    rows = rows.where(F.col("_id").isNotNull() & ~F.exists("labels", lambda x: x.isNull()))
    total = max(rows.count(), 1)
    drawn = stage(rows.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_documents / total))), "labels-drawn")
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).where("text is not null")
    found = (
        texts.join(drawn, F.col("_doc") == F.col("_id")).select("text", "labels")
        .mapInArrow(_training_rows, "labels array<double>, words binary, shape binary").toArrow()
    )
    if not found.num_rows:
        none = np.zeros(1 << WORD_BITS, np.float32)
        return Chain([Link(c, none, np.zeros(_SHAPE + k), 0.0, 1.0) for k, c in enumerate(labels)], np.zeros(_SHAPE), np.ones(_SHAPE))
    words = [np.frombuffer(w, "<i4") for w in found.column("words").to_pylist()]
    owner = np.repeat(np.arange(len(words)), [w.size for w in words])
    shape = np.frombuffer(b"".join(found.column("shape").to_pylist())).reshape(-1, _SHAPE)
    return fit_chain(labels, np.array(found.column("labels").to_pylist()), owner, np.concatenate(words).astype(np.int64), shape)


def probabilities(chain: Chain, column: pa.Array) -> np.ndarray:
    """One row for each text, one column for each label."""
    out = np.zeros((len(column), len(chain.links)))
    used = np.zeros(1 << WORD_BITS, bool)
    for link in chain.links:
        used |= link.words != 0
    for row, owner, bucket, shape in features(column):
        telling = used[bucket]
        pairs = textops.distinct((owner[telling] << WORD_BITS) | bucket[telling])
        owner, bucket = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
        dense = (shape - chain.centre) / chain.scale
        for k, link in enumerate(chain.links):
            p = _apply((link.words, link.dense, link.bias), owner, bucket, dense)
            out[row : row + len(shape), k] = p
            dense = np.column_stack([dense, p])
    return out


def classify(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """[doc_id, then <label> boolean and p_<label> double for each label] for every row.

    A null text counts as empty.  Repeated rows repeat their result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(chain)
    names = [link.label for link in chain.links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = probabilities(held.value, batch.column(1))
            columns = [x for k, link in enumerate(held.value.links) for x in (pa.array(p[:, k] >= link.cut), pa.array(np.ascontiguousarray(p[:, k])))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(f"{x}{n}" for n in names for x in ("", "p_"))])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"`{n}` boolean, `p_{n}` double" for n in names))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, toxic, p_toxic, p_quality]: toxicity of every document, after its quality."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    chain = train(docs, read_table(spark, data_dir, "labels"), ["quality", "toxic"])
    return classify(docs, chain).select("doc_id", "toxic", "p_toxic", "p_quality")
