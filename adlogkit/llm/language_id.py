"""Language identification by prediction by partial matching (PPM).

Each language has a byte model of variable order: the probability of the next
byte is taken from the longest context that was kept, and bytes that were
never seen there escape to the next shorter one (escape method C with
exclusion; Cleary & Witten 1984, Moffat 1990).  The statistics are frozen after
training, so the exact code length of a text under every model is a sum of
table look-ups.  The language that needs the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlogkit.llm import textops
from adlogkit.session import ship_package
from adlogkit.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled documents learned from, per language (chosen by a hash of their id).
TRAINING_DOCUMENTS = 4_000
#: Contexts of two and three bytes that the models keep, most frequent first.
MAX_CONTEXTS = 12_000
#: A context must have been seen this often to be kept.
MIN_CONTEXT_COUNT = 8
_ORDER = 3


@dataclass(frozen=True)
class LanguageModels:
    """Frozen code lengths: ``bits[state * n_symbols + symbol, language]``."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 stands for the start of a text and unknown bytes
    state: np.ndarray  # the last three symbols -> longest kept context
    bits: np.ndarray
    n_symbols: int


def _windows(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For every byte the bytes 3, 2 and 1 before it in the same text (0 before its start)."""
    shifted = []
    starts = offsets[:-1]
    for back in range(_ORDER, 0, -1):
        x = np.zeros_like(data)
        x[back:] = data[:-back] if data.size > back else data[:0]
        for k in range(back):
            at = starts + k
            x[at[at < offsets[1:]]] = 0
        shifted.append(x)
    return shifted


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each three bytes, per language and task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, codes: np.ndarray, counts: np.ndarray) -> None:
        if lang in totals:
            codes = np.concatenate((totals[lang][0], codes))
            counts = np.concatenate((totals[lang][1], counts))
        codes, inverse = np.unique(codes, return_inverse=True)
        totals[lang] = codes, np.bincount(inverse, counts).astype(np.int64)

    for batch in batches:
        labels = np.array(batch.column(0).to_pylist(), dtype=object)
        for row, data, offsets in textops.slices(batch.column(1)):
            code = np.zeros(data.size, np.uint32)
            for x in (*_windows(data, offsets), data):
                code = (code << np.uint32(8)) | x
            lang_of = np.repeat(labels[row : row + len(offsets) - 1], np.diff(offsets))
            for lang in set(labels[row : row + len(offsets) - 1]):
                add(lang, *np.unique(code[lang_of == lang], return_counts=True))
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * codes.size, pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
            ["lang", "code", "n"],
        )


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_documents: int = TRAINING_DOCUMENTS,
) -> LanguageModels:
    """Learn one model per language from at most about ``max_documents`` of its documents.

    Rows without text, language or id teach nothing.  The models' size is
    bounded by ``MAX_CONTEXTS`` and the number of languages.
    """
    ship_package(docs.sparkSession)
    d = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)).alias("draw"),
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col(id_col).isNotNull())
    sizes = {r.lang: r.n for r in d.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("draw") < max_documents / n))
    counted = (
        d.where(chosen).select("lang", "text").mapInArrow(_count_windows, "lang string, code long, n long")
        .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    )
    return build(sorted(sizes), counted["lang"].to_numpy(), counted["code"].to_numpy(np.int64), counted["n"].to_numpy(np.int64))


def build(languages: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Models from the counts of four-byte windows per language."""
    raw = np.stack([(code >> shift) & 255 for shift in (24, 16, 8, 0)]) if code.size else np.zeros((4, 0), np.int64)
    known = np.flatnonzero(np.bincount(raw[3], minlength=256)[1:]) + 1
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, known.size + 1)
    size = known.size + 1
    s = symbol[raw]
    of = np.searchsorted(np.array(languages, dtype=object), lang) if len(languages) else np.zeros(0, np.int64)

    # Which contexts of each length to keep; state 0 is the empty context.
    keys = [np.zeros(code.size, np.int64)]
    for order in range(1, _ORDER + 1):
        keys.append(keys[-1] + s[_ORDER - order] * size ** (order - 1))
    kept, first_state, n_states = [np.zeros(1, np.int64)], [0], 1
    for order in range(1, _ORDER + 1):
        seen = np.bincount(keys[order], n, minlength=size**order)
        best = np.argsort(-seen, kind="stable")[: size if order == 1 else MAX_CONTEXTS // 2]
        best = np.sort(best[seen[best] >= (1 if order == 1 else MIN_CONTEXT_COUNT)])
        kept.append(best)
        first_state.append(n_states)
        n_states += best.size

    state = np.zeros(size**_ORDER, np.int32)
    everything = np.arange(size**_ORDER, dtype=np.int64)
    probability = np.zeros((len(languages), n_states, size))
    #: How many byte values symbol 0 stands for; they share its probability evenly.
    weight = np.ones(size)
    weight[0] = max(1, 256 - known.size)
    for order in range(_ORDER + 1):
        table = np.full(size**order, -1, np.int64)
        table[kept[order]] = np.arange(kept[order].size) + first_state[order]
        # Contexts of this length use the longest kept context that ends them.
        longer = table[everything % size**order]
        parents = state[kept[order]] if order else np.zeros(1, np.int64)
        state = np.where(longer >= 0, longer, state).astype(np.int32)
        at = table[keys[order]] - first_state[order]
        ok = at >= 0
        for k in range(len(languages)):
            use = ok & (of == k)
            counts = np.bincount(at[use] * size + s[3][use], n[use], minlength=kept[order].size * size)
            counts = counts.reshape(-1, size)[: kept[order].size]
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            shorter = probability[k][parents] if order else np.tile(weight / weight.sum(), (1, 1))
            unseen = np.where(counts > 0, 0, shorter)
            left = unseen.sum(1, keepdims=True)
            escape = kinds / np.maximum(total + kinds, 1) / np.maximum(left, 1e-12)
            p = np.where(total > 0, np.where(counts > 0, counts / np.maximum(total + kinds, 1), unseen * escape), shorter)
            probability[k][first_state[order] : first_state[order] + kept[order].size] = p
    bits = -np.log2(np.maximum(probability / weight, 1e-12))
    by_place = np.moveaxis(bits, 0, -1).reshape(n_states * size, len(languages))
    return LanguageModels(languages, symbol, state, np.ascontiguousarray(by_place, np.float32), size)


def code_lengths(models: LanguageModels, column: pa.Array) -> np.ndarray:
    """Bits that each text of a column needs under each language's model."""
    size = models.n_symbols
    out = np.zeros((len(column), len(models.languages)))
    for row, data, offsets in textops.slices(column, 1 << 20):
        if not data.size:
            continue
        context = np.zeros(data.size, np.int64)
        for x in _windows(data, offsets):
            context = context * size + models.symbol[x]
        at = models.state[context].astype(np.int64) * size + models.symbol[data]
        full = np.flatnonzero(offsets[1:] > offsets[:-1])
        out[row + full] = np.add.reduceat(models.bits[at], offsets[full], axis=0, dtype=np.float64)
    return out


def _predict(models: LanguageModels, column: pa.Array, has_letter: pa.Array):
    """(language or und, its share of the probability, bits per byte) for every text."""
    lengths = np.diff(textops.utf8(column)[1])
    known = np.asarray(has_letter.fill_null(False).to_numpy(zero_copy_only=False), bool) & bool(models.languages)
    if not models.languages:
        none = np.zeros(len(column))
        return np.full(len(column), UNDETERMINED, object), none, none
    bits = code_lengths(models, column)
    best = bits.argmin(1)
    least = bits.min(1)
    share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    names = np.array(models.languages, dtype=object)[best]
    names[~known] = UNDETERMINED
    return names, np.where(known, share, 0.0), least / np.maximum(lengths, 1)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """[id, lang_pred, score, bits_per_byte] for every row, from its whole text.

    ``lang_pred`` is ``und`` with score 0 for a null text or one without any
    letter.  The score is the winner's share of the probability over all
    models.  Repeated rows repeat their result; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, rate = _predict(held.value, batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rate)],
                [id_col, "lang_pred", "score", "bits_per_byte"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col), _has_letter(F.col(text_col)))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double")


def keep_identified(docs: DataFrame, models: LanguageModels, max_bits_per_byte: float = 8.0, text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose language can be told.

    Rejected are null texts, texts without a letter, and texts that even the
    best model cannot store in fewer bits than they have.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            names, _, rate = _predict(held.value, batch.column(text_at), batch.column(last))
            keep = (names != UNDETERMINED) & (rate < max_bits_per_byte)
            yield batch.select(range(last)).filter(pa.array(keep, pa.bool_()))

    text_at = docs.columns.index(text_col)
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns), _has_letter(F.col(text_col)).alias("_letter"))
    return rows.mapInArrow(run, T.StructType(docs.schema.fields))


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, held_out, lang_pred, score]: the language of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    models = train(docs.where(~held_out()))
    return identify(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
