"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams they contain: the kernel is
the size of the intersection over the geometric mean of the sizes.  Kernel ridge
regression, one language against the rest, is solved on a few landmark texts
(Nystrom's method), and whole batches of texts are scored with matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmap.llm.shingles import LOWER

#: Texts learned from for each language, landmarks among them all, and n-grams compared.
EXAMPLES = 300
LANDMARKS = 256
N_GRAMS = 4096
LENGTHS = (1, 2, 3)
RIDGE = 1e-4
SHARPNESS = 6.0

BYTES = LOWER.astype(np.uint32) - 1
LETTER = re.compile(r"[^\W\d_]")  # and some numbers, such as ½


def gram_codes(text: bytes) -> np.ndarray:
    """16-bit hashes of all n-grams of a text, repeats included; A-Z count as a-z."""
    data = BYTES[np.frombuffer(text, dtype=np.uint8)]
    rolled, found = data, []
    for n in range(1, max(LENGTHS) + 1):
        if n > 1:
            rolled = (rolled[:-1] << np.uint32(8)) | data[n - 1:]
        if n in LENGTHS:
            found.append(((rolled + np.uint32(n << 24)) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """`column` gives the kernel's column of an n-gram code (N_GRAMS: none), `weights` the languages' weights."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A probability for each text and language."""
        values = _kernel_rows([gram_codes(t) for t in texts], self.column) @ self.weights
        values = np.exp(SHARPNESS * (values - values.max(axis=1, keepdims=True)))
        return values / values.sum(axis=1, keepdims=True)


def _kernel_rows(codes: list[np.ndarray], column: np.ndarray) -> np.ndarray:
    present = np.zeros((len(codes), N_GRAMS + 1), dtype=np.float32)
    for row, found in zip(present, codes, strict=True):
        row[column[found]] = 1
    present = present[:, :N_GRAMS]
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit_languages(examples: DataFrame) -> LanguageModel | None:
    """Learn from texts (doc_id, text, lang), at most EXAMPLES for each language; None if there are none."""
    usable = examples.where("doc_id is not null and text is not null and lang is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = F.broadcast(usable.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= EXAMPLES).drop("turn"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(gram_codes(t.as_py().encode())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["lang", "codes"])

    rows = usable.join(chosen, ["doc_id", "lang"]).select("lang", "text").mapInArrow(gather, "lang string, codes binary").toArrow()
    if not rows.num_rows:
        return None
    rows = sorted(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True))
    codes = [np.frombuffer(c, dtype=np.uint16) for _, c in rows]
    languages = sorted({lang for lang, _ in rows})
    share = np.bincount(np.concatenate(codes), minlength=65536) / len(rows)
    column = np.full(65536, N_GRAMS, dtype=np.int32)
    column[np.argsort(-share * (1 - share), kind="stable")[:N_GRAMS]] = np.arange(N_GRAMS)

    x = _kernel_rows(codes, column).astype(np.float64)
    landmarks = x[np.unique(np.linspace(0, len(x) - 1, LANDMARKS).astype(int))]
    wanted = np.array([[1.0 if lang == known else -1.0 for known in languages] for lang, _ in rows])
    kernel, among = x @ landmarks.T, landmarks @ landmarks.T
    solved = np.linalg.solve(kernel.T @ kernel + RIDGE * len(x) * (among + np.eye(len(among))), kernel.T @ wanted)
    return LanguageModel(languages, column, (landmarks.T @ solved).astype(np.float32))


def identify_languages(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, judged by its whole text alone.

    `lang_pred` is one of the languages in `examples`, or `und` with score 0 if
    the text is null or has no letter, or if there are no examples.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_languages(examples))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                texts = [t.as_py() or "" for t in batch.column(1)]
                names, scores = ["und"] * len(texts), [0.0] * len(texts)
                rows = [i for i, t in enumerate(texts) if known is not None and any(m[0].isalpha() for m in LETTER.finditer(t))]
                if rows:
                    found = known.scores([texts[i].encode() for i in rows])
                    for i, best, values in zip(rows, found.argmax(axis=1).tolist(), found, strict=True):
                        names[i], scores[i] = known.languages[best], float(values[best])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
