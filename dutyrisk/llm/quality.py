"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its mix of
characters and its repetitiveness; gated attention, learnt from document
labels alone, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.llm.sampling import label_share, sampled_texts
from dutyrisk.llm.windows import Adam, byte_windows, text_blocks

#: Bytes a passage holds.
PASSAGE = 512
#: Buckets in which distinct four-byte strings of a passage are counted.
BUCKETS = 2048
#: Passages encoded at once.
PASSAGES_AT_ONCE = 1024


def _character_classes() -> np.ndarray:
    """Small and capital letters, digits, bytes beyond ASCII and fillers by kind; other characters each alone."""
    classes = np.zeros(256, np.int64)
    kinds = [range(97, 123), range(65, 91), range(48, 58), range(128, 256), range(1)]
    for number, kind in enumerate(kinds):
        classes[list(kind)] = number
    alone = sorted(set(range(256)).difference(*kinds))
    classes[alone] = np.arange(len(kinds), len(kinds) + len(alone))
    return classes


CLASSES = _character_classes()
FILLER = int(CLASSES[0])
FEATURES = int(CLASSES.max()) + 3


def encode_passages(passages: np.ndarray) -> np.ndarray:
    """Roots of character shares, share of distinct four-byte strings, and how full each passage is."""
    rows, kinds = np.arange(len(passages))[:, None], FEATURES - 2
    counts = np.bincount((rows * kinds + CLASSES[passages]).ravel(), minlength=len(passages) * kinds)
    counts = counts.reshape(len(passages), kinds).astype(np.float32)
    filled = np.maximum(passages.shape[1] - counts[:, FILLER], 1)
    counts[:, FILLER] = 0
    word = passages.astype(np.uint32)
    four = word[:, :-3] + (word[:, 1:-2] << 8) + (word[:, 2:-1] << 16) + (word[:, 3:] << 24)
    seen = np.zeros((len(passages), BUCKETS), bool)
    seen[rows, (four * np.uint32(2654435761)) >> np.uint32(21)] = True
    distinct = seen.sum(axis=1) / filled
    return np.column_stack([np.sqrt(counts / filled[:, None]), distinct, filled / passages.shape[1]]).astype(np.float32)


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    passages, starts = byte_windows(texts, PASSAGE)
    parts = [encode_passages(passages[at:at + PASSAGES_AT_ONCE]) for at in range(0, len(passages), PASSAGES_AT_ONCE)]
    return np.concatenate(parts), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a logistic score of the weighted sum."""

    def __init__(self, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, hidden), "encode0": hidden, "tanh": (hidden, 16), "gate": (hidden, 16), "weigh": 16,
                 "score": hidden, "score0": 1}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
        self.centre, self.spread = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.centre) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        energy = (t * g) @ w["weigh"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention /= np.add.reduceat(attention, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * h, starts, axis=0)
        return {"x": x, "h": h, "t": t, "g": g, "bag": bag, "attention": attention, "pooled": pooled,
                "logit": pooled @ w["score"] + w["score0"]}

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int) -> None:
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 0.01
        adam, w = Adam(self.weights, rate=0.01), self.weights
        for _ in range(steps):
            f = self.forward(features, starts)
            wrong = (_sigmoid(f["logit"]) - labels) / len(labels)
            to_pooled = np.outer(wrong, w["score"])[f["bag"]]
            gain = ((f["h"] - f["pooled"][f["bag"]]) * to_pooled).sum(axis=1) * f["attention"]
            to_t, to_g = np.outer(gain, w["weigh"]) * f["g"], np.outer(gain, w["weigh"]) * f["t"]
            to_t, to_g = to_t * (1 - f["t"] ** 2), to_g * f["g"] * (1 - f["g"])
            to_h = f["attention"][:, None] * to_pooled + to_t @ w["tanh"].T + to_g @ w["gate"].T
            to_h *= 1 - f["h"] ** 2
            adam.step({
                "encode": f["x"].T @ to_h + 1e-4 * w["encode"], "encode0": to_h.sum(axis=0), "tanh": f["h"].T @ to_t,
                "gate": f["h"].T @ to_g, "weigh": (f["t"] * f["g"]).T @ gain,
                "score": f["pooled"].T @ wrong + 1e-4 * w["score"], "score0": wrong.sum(keepdims=True)})

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.forward(*encode(texts))["logit"])


def train_quality(
    docs: DataFrame,
    labelled: DataFrame,
    *,
    fit_documents: int = 3000,
    fit_passages: int = 24,
    steps: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AttentionModel:
    """A model learnt from at most ``fit_documents`` labelled documents.

    ``labelled`` has an ``id`` and a ``label`` of 1 (good) or 0. The documents
    are balanced over labels; of a long one, ``fit_passages`` passages spread
    over it are learnt from. Scores follow the labels' true frequency. Without
    labelled documents the model is left untrained.
    """
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                features, _ = encode([text.as_py()])
                spread = np.unique(np.linspace(0, len(features) - 1, fit_passages).astype(int))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, 1), batch.column("label").slice(row, 1).cast(pa.int32()),
                     pa.array([features[spread].tobytes()])], names=["id", "label", "features"])

    sample = sampled_texts(docs, labelled, fit_documents, id_col, text_col).select("id", "label", "text")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = sample.mapInArrow(encoded, f"id {id_type}, label int, features binary").orderBy("id").collect()
    model = AttentionModel()
    if rows:
        bags = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
        starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(np.int64)
        labels = np.array([r.label for r in rows], np.float32)
        model.fit(np.concatenate(bags), starts, labels, steps)
        share, learnt = label_share(labelled), (labels.sum() + 1) / (len(labels) + 2)
        model.weights["score0"] += np.float32(np.log(share / (1 - share)) - np.log(learnt / (1 - learnt)))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher for better texts) for every row, beside the id column.

    All passages of a text take part. Null and empty texts are scored as one
    empty passage; repeated rows are repeated and other columns ignored.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(texts) for texts in text_blocks(batch.column(1))]
            scores = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores.astype(np.float64))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(score, schema)
