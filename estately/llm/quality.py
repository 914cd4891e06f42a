"""Quality classifier by compression: is a text more like the good or the bad examples?

Two Zstandard dictionaries are built from labelled texts, one per label. A text is cut into
segments, each compressed with either dictionary; how many bytes the good dictionary saves
over the bad one, per byte of text, is calibrated to the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.columns import with_made_column
from estately.sources.tables import read_table

#: Labelled texts per label that a model is fitted on, and about how many bytes a long one adds to it.
SAMPLE_TEXTS = 4_000
SAMPLE_BYTES = 16_384
SEGMENT_BYTES = 1_024
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Texts with at least this probability count as good.
GOOD_FROM = 0.3
#: Savings beyond this share of the text say no more than the share itself.
MOST_SAVED = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for label 0 and 1 (None without examples) and the calibration's two weights."""

    dictionaries: tuple[bytes, bytes] | None
    intercept: float
    slope: float


def _segments(text: bytes) -> list[bytes]:
    return [text[a:a + SEGMENT_BYTES] for a in range(0, len(text), SEGMENT_BYTES)]


def _spread_bytes(text: Column) -> Column:
    """A long text's share of the sample: segments spread evenly from its beginning to its end."""
    pieces = SAMPLE_BYTES // SEGMENT_BYTES
    last = F.octet_length(text) - SEGMENT_BYTES
    spread = F.concat(*(text.substr(F.floor(last * i / (pieces - 1)).cast("int") + 1, F.lit(SEGMENT_BYTES)) for i in range(pieces)))
    return F.when(F.octet_length(text) > SAMPLE_BYTES, spread).otherwise(text)


def _savings(dictionaries: tuple[bytes, bytes], texts: Iterable[bytes]) -> np.ndarray:
    """Per text, the bytes that the dictionary of label 1 saves over that of label 0, per byte."""
    packers = []
    for content in dictionaries:
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                write_checksum=False, write_dict_id=False).compress)
    bad, good = packers
    saved = [sum(len(bad(s)) - len(good(s)) for s in _segments(t)) / max(len(t), 1) for t in texts]
    return np.clip(np.array(saved, dtype=float), -MOST_SAVED, MOST_SAVED) / MOST_SAVED


def _probability(saved: np.ndarray, intercept: float, slope: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(intercept + slope * saved, -30, 30)))


def _calibrate(saved: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the saving, by Newton steps with a small penalty."""
    inputs, w = np.column_stack([np.ones(len(saved)), saved]), np.zeros(2)
    for _ in range(50):
        p = _probability(saved, *w)
        slope = inputs.T @ (weights * (labels - p)) - 1e-2 * w
        w = w + np.linalg.solve((inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on at most SAMPLE_TEXTS labelled texts per label, chosen by a hash of their id.

    Half of the sample builds the dictionaries and the other half calibrates them, weighted
    to the labels' true shares. Of a long text, segments from all over it are taken. Labels other than 0 and 1 are ignored. With examples of one
    label only, or too few for a dictionary, the model answers with that label's share.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    shares = {r["label"]: r["count"] for r in known.groupBy(F.col(label_col).cast("int").alias("label")).count().collect()}
    total = sum(shares.values())
    plain = QualityModel(None, float(np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5))), 0.0)
    if len(shares) < 2:
        return plain
    chosen = None
    for label in (0, 1):
        part = (known.where(F.col(label_col) == label).select(F.col(id_col).alias("id"), F.lit(label).alias("label"))
                .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = (texts.where("octet_length(text) > 0").join(F.broadcast(chosen), "id")  # bounded by SAMPLE_TEXTS
            .select("id", "label", _spread_bytes(F.col("text")).alias("text")).collect())
    rows.sort(key=lambda r: (r["id"], bytes(r["text"])))
    dictionaries = []
    for label in (0, 1):
        mine = [bytes(r["text"]) for r in rows if r["label"] == label][::2]
        try:
            dictionaries.append(zstandard.train_dictionary(
                DICTIONARY_BYTES, [s for t in mine for s in _segments(t)], level=LEVEL).as_bytes())
        except zstandard.ZstdError:  # too little text to choose from
            return plain
    rest = [r for label in (0, 1) for r in [r for r in rows if r["label"] == label][1::2]]
    y = np.array([r["label"] for r in rest], dtype=float)
    if len(set(y.tolist())) < 2:
        return plain
    weights = np.where(y == 1, shares[1] / total / y.mean(), shares[0] / total / (1 - y.mean()))
    saved = _savings((dictionaries[0], dictionaries[1]), [bytes(r["text"]) for r in rest])
    return QualityModel((dictionaries[0], dictionaries[1]), *_calibrate(saved, y, weights))


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: the probability, from 0 to 1, that the whole text is a good one.

    A null or empty text saves nothing with either dictionary and gets the score for that.
    """

    def start():
        def scores(texts) -> np.ndarray:
            if model.dictionaries is None:
                return _probability(np.zeros(len(texts)), model.intercept, model.slope)
            given = (t.encode() if t else b"" for t in texts.to_pylist())
            return _probability(_savings(model.dictionaries, given), model.intercept, model.slope)

        return scores

    return with_made_column(df, text_col, score_col, "double", start)


def is_held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept from fitting, to measure the classifier on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    scored = score_quality(docs, fit_quality(docs, labels)).drop("text")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
