"""Language of whole documents, learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm import byte_gru
from shopstream.llm.rows import in_small_batches
from shopstream.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents that training takes of each language at most, chosen by hash.
TRAINING_DOCUMENTS = 600
#: Distinct texts that compete for each of these places; a sieve by hash lets no more through, however large the corpus.
CANDIDATES = 4
#: Bytes of a training window; each training document gives one, from a place chosen by hash.
TRAINING_BYTES = 64
#: Bytes that the network reads at a time when it predicts.
WINDOW = 128
#: Windows that are read side by side.
BATCH = 4096
#: Below this mean probability, no language counts as recognised.
LEAST_SCORE = 0.3


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn(labelled: DataFrame, seed: int = 0) -> tuple[list[str], dict[str, np.ndarray]]:
    """Fit the network on ``text`` and ``lang``; rows where one is null or empty are left out.

    Only a bounded sample is read back: windows of TRAINING_DOCUMENTS distinct
    texts per language.  Repeated texts count once.
    """
    usable = labelled.where("lang is not null and text <> ''").select("lang", "text", F.xxhash64("text").alias("draw"))
    # One row per language, of which the network has few: it has an output for each.
    texts = F.broadcast(usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")))
    place = F.pmod("draw", F.lit(1 << 53)) / F.lit(float(1 << 53))
    sieved = usable.join(texts, "lang").where(place * F.col("texts") <= CANDIDATES * TRAINING_DOCUMENTS)
    start = F.pmod(F.xxhash64("text", F.lit(seed)), F.greatest(F.length("text") - TRAINING_BYTES, F.lit(1))) + 1
    window = F.substr("text", start.cast("int"), F.lit(TRAINING_BYTES)).alias("text")
    windows = sieved.select("lang", window, "draw").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = windows.withColumn("rank", rank).where(F.col("rank") <= TRAINING_DOCUMENTS).select("lang", "text").collect()
    languages = sorted({row.lang for row in rows})
    sample = np.zeros((len(rows), TRAINING_BYTES), dtype=np.uint8)
    for at, row in enumerate(rows):
        code = row.text.encode()[:TRAINING_BYTES]
        sample[at, : len(code)] = np.frombuffer(code, dtype=np.uint8)
    labels = np.array([languages.index(row.lang) for row in rows], dtype=int)
    return languages, byte_gru.train(sample, labels, len(languages), seed=seed) if len(languages) > 1 else {}


def _window_sums(p: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Sum of the class probabilities over each window's positions, padding left out."""
    return np.einsum("tcw,wt->wc", byte_gru.label_positions(p, windows), windows != byte_gru.PAD)


def text_probabilities(p: dict[str, np.ndarray], texts: list[str]) -> np.ndarray:
    """Mean class probabilities over all positions of each whole text."""
    codes = [text.encode(errors="replace") for text in texts]
    parts = np.array([max(1, -(-len(code) // WINDOW)) for code in codes])
    lines = b"".join(code.ljust(n * WINDOW, b"\0") for code, n in zip(codes, parts))
    windows = np.frombuffer(lines, dtype=np.uint8).reshape(-1, WINDOW)
    sums = np.concatenate([_window_sums(p, windows[at : at + BATCH]) for at in range(0, len(windows), BATCH)])
    totals = np.add.reduceat(sums, np.cumsum(parts) - parts)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, languages: list[str], p: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows of ``docs``, judged by ``text`` alone.

    Text that is null or has no letter, and any text if nothing was learned,
    gives UNKNOWN with score 0.  With a single language learned, that is the
    prediction with score 1.  All columns of ``docs`` are kept, but earlier
    ``lang_pred`` and ``score`` are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index("text")

    def judge(texts: list[str]) -> list[tuple[str, float]]:
        if len(languages) < 2:
            return [(languages[0], 1.0)] * len(texts)
        shares = text_probabilities(p, texts)
        return [(languages[best], float(share[best])) for best, share in zip(shares.argmax(axis=1), shares)]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * batch.num_rows
            waiting, size = [], 0
            for row, text in enumerate([*batch.column(at), None]):
                text = text and text.as_py()
                if languages and text and any(map(str.isalpha, text)):
                    waiting.append((row, text))
                    size += len(text)
                if waiting and (size > WINDOW * BATCH or row == batch.num_rows):
                    for (place, _), judged in zip(waiting, judge([text for _, text in waiting])):
                        found[place] = judged
                    waiting, size = [], 0
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return in_small_batches(kept).mapInArrow(label, schema)


def keep_recognised(docs: DataFrame) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing.

    Learns from the labelled documents of ``docs`` itself; if these are none,
    nothing can be judged and all documents stay.  Other columns are kept as
    they are, whatever their names.
    """
    languages, model = learn(docs.where(~held_out(F.col("doc_id"))))
    if not languages:
        return docs
    judged = predict(docs.select("text", F.struct(*docs.columns).alias("row")), languages, model)
    known = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return known.select(*(lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", "text"), *model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
