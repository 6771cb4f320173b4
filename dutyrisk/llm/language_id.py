"""Language identification with a convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's bytes;
the maximum of each filter in a window feeds a softmax over the languages.
A text's prediction averages all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.llm.sampling import sampled_texts
from dutyrisk.llm.windows import Adam, byte_windows, text_blocks

#: Bytes a window holds.
WINDOW = 256
WIDTHS = (2, 3, 4)
#: Windows answered at once, so that what is looked up stays in the processor's cache.
WINDOWS_AT_ONCE = 64
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """A filter is a weight per place and byte: a convolution over one-hot bytes."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], filters: int, rng: np.random.Generator) -> ByteNetwork:
        weights = {f"conv{w}": rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS}
        weights["out"] = rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32)
        weights["bias"] = np.zeros(len(languages), np.float32)
        return cls(languages, weights)

    def activations(self, windows: np.ndarray, width: int) -> np.ndarray:
        kernel, places = self.weights[f"conv{width}"], windows.shape[1] - width + 1
        return sum(kernel[j].take(windows[:, j:j + places], axis=0) for j in range(width))

    def fit(self, windows: np.ndarray, targets: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        """Minimise cross-entropy; only the place of each maximum passes a gradient on."""
        adam = Adam(self.weights, rate=0.01)
        filters = self.weights["conv2"].shape[2]
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
                x, rows = windows[batch], np.arange(len(batch))
                found = {w: self.activations(x, w) for w in WIDTHS}
                places = {w: a.argmax(axis=1) for w, a in found.items()}
                pooled = np.concatenate([a.max(axis=1) for a in found.values()], axis=1)
                wrong = self.softmax(pooled)
                wrong[rows, targets[batch]] -= 1
                wrong /= len(batch)
                back = wrong @ self.weights["out"].T
                gradients = {"out": pooled.T @ wrong, "bias": wrong.sum(axis=0)}
                for n, w in enumerate(WIDTHS):
                    gradient = np.zeros_like(self.weights[f"conv{w}"])
                    for j in range(w):
                        read = x[rows[:, None], places[w] + j]
                        np.add.at(gradient, (j, read, np.arange(filters)), back[:, n * filters:(n + 1) * filters])
                    gradients[f"conv{w}"] = gradient
                adam.step(gradients)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities per window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[at:at + WINDOWS_AT_ONCE]
            out[at:at + WINDOWS_AT_ONCE] = self.softmax(
                np.concatenate([self.activations(part, w).max(axis=1) for w in WIDTHS], axis=1))
        return out


def train_languages(
    docs: DataFrame,
    *,
    fit_documents: int = 4000,
    filters: int = 8,
    epochs: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> ByteNetwork:
    """A network learnt from one window of each of at most ``fit_documents`` documents.

    The documents are balanced over languages, the windows lie at random
    places. Without any labelled document the network knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label")).where("label is not null")
    place = F.pmod(F.xxhash64("id"), F.greatest(F.char_length("text") - WINDOW + 1, F.lit(1))) + 1
    rows = sampled_texts(docs.where(F.length(text_col) > 0), labelled, fit_documents, id_col, text_col).select(
        "id", "label", F.substr("text", place.cast("int"), F.lit(WINDOW)).alias("text")).orderBy("id").collect()
    languages = sorted({r.label for r in rows})
    rng = np.random.default_rng(5)
    network = ByteNetwork.untrained(languages, filters, rng)
    if rows:
        windows, starts = byte_windows([r.text for r in rows], WINDOW)
        network.fit(windows[starts], np.array([languages.index(r.label) for r in rows]), epochs, rng)
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every row, beside the id column.

    All windows of a text count by the bytes they hold. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the network
    knows no language. Repeated rows are repeated; other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for texts in text_blocks(batch.column(1)):
                readable = [bool(network.languages) and any(map(str.isalpha, t or "")) for t in texts]
                if any(readable):
                    windows, starts = byte_windows(texts, WINDOW)
                    share = network.probabilities(windows) * np.maximum((windows != 0).sum(axis=1), 1)[:, None]
                    total = np.add.reduceat(share, starts, axis=0)
                    total /= total.sum(axis=1, keepdims=True)
                for row, known in enumerate(readable):
                    best = int(total[row].argmax()) if known else 0
                    names.append(network.languages[best] if known else UNDETERMINED)
                    scores.append(min(float(total[row, best]), 1.0) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(predict, schema)
