"""Toxic passages by maximum-scoring segments of word log-odds.

Every word has log-odds of occurring in toxic rather than clean documents,
with a Dirichlet prior: the estimate for a word starts from that of its
beginning, so new forms of a known stem count too. A linear scan finds all
maximal segments of a text whose summed log-odds stand out. Chance segments
follow an extreme-value distribution, which turns a segment's sum and the
text's length into the number of such segments expected by chance.

Passages are judged by all their words. For the text as a whole a word counts
once, as log-odds tell what it means that a document holds a word at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyrisk.llm.sampling import label_share, sampled_texts
from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Lengths of the beginnings that a word's estimate passes through before the whole word.
STEMS = (3, 4, 5, 6, 8)
#: Documents a prior counts as.
PRIOR = 2.0
#: Taken from every word's log-odds, so that chance words sum to less than nothing.
DRIFT = 1.0
EDGES = ".,;:!?\"'()[]{}<>|&*#$%-_"
#: Words whose scores a worker remembers.
CACHED_WORDS = 500_000


def units(word: str) -> list[str]:
    """A word's beginnings, short ones first, then the whole word with an end mark."""
    return [word[:n] for n in STEMS if n < len(word)] + [word + "$"]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first and last+1 place, and sum.

    Each positive score opens a segment. It is joined to an earlier one whose
    start lies lower as long as the sum rises by it. Every segment remembers
    the nearest earlier one with a lower start, which keeps the scan linear.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, lower one
    for at in np.flatnonzero(scores > 0).tolist():
        first, end, before, after = at, at + 1, float(sums[at]), float(sums[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            first, _, before, _, further = found[lower]
            del found[lower:]
            lower = further
        found.append((first, end, before, after, lower))
    return [(first, end, after - before) for first, end, before, after, _ in found]


class WordScores(dict):
    """Log-odds less the drift for each word as written, remembered up to a bound."""

    def __init__(self, log_odds: dict[str, float]):
        self.log_odds = log_odds

    def __missing__(self, word: str) -> float:
        known = (self.log_odds[u] for u in reversed(units(word.strip(EDGES))) if u in self.log_odds)
        score = next(known, 0.0) - DRIFT
        if len(self) < CACHED_WORDS:
            self[word] = score
        return score


@dataclass
class ExtremeValues:
    """The law of the best chance segment: P(best <= x) = exp(-chance * words * exp(-rate * x))."""

    rate: float = 1.0
    chance: float = 0.1

    def surprise(self, sums: list[float], words: int) -> np.ndarray:
        """Minus the logarithm of the number of segments this good expected by chance."""
        return self.rate * np.array(sums, float) - np.log(self.chance * max(words, 1))

    def weigh(self, sums: list[float], words: int) -> float:
        """The surprise of all segments that chance does not explain, on a log scale."""
        return float(np.log1p(np.maximum(self.surprise(sums, words), 0).sum()))


@dataclass
class ToxicityModel:
    """Log-odds of words, the laws of chance segments, and the final scale.

    Segments follow one law with all their words, and another with each word
    of the text counted once.
    """

    log_odds: dict[str, float]
    all_words: ExtremeValues = field(default_factory=ExtremeValues)
    once: ExtremeValues = field(default_factory=ExtremeValues)
    slope: float = 1.0
    offset: float = -3.0
    _words: WordScores | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]], list[float]]:
        """Number of words, the maximal segments with their sums, and the sums with each word counted once.

        A word counts where it stands in the greatest segment that holds it,
        so a dense passage keeps words that also occur elsewhere.
        """
        if self._words is None:
            self._words = WordScores(self.log_odds)
        words = (text or "").lower().split()
        scores = np.fromiter(map(self._words.__getitem__, words), float, len(words))
        found = segments(scores)
        places = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
        if len(places) == len(words):
            return len(words), found, [s for *_, s in found]
        for first, end, _ in sorted(found, key=lambda f: f[2]):
            places.update(zip(reversed(words[first:end]), range(end - 1, first - 1, -1)))
        counted, once = list(places.values()), np.full(len(words), -DRIFT)
        once[counted] = scores[counted]
        return len(words), found, [s for *_, s in segments(once)]

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """What a text's segments weigh, and the significant passages."""
        words, found, once = self.passages(text)
        surprises = self.all_words.surprise([s for *_, s in found], words)
        return self.once.weigh(once, words), [(a, b, float(x)) for (a, b, _), x in zip(found, surprises) if x > 0]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _log_odds(sample: DataFrame, max_units: int) -> dict[str, float]:
    """Log-odds of the most frequent units, counting each document once."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                words = {w.strip(EDGES) for w in text.as_py().lower().split()}
                counts[label].update({u for w in words for u in units(w)})
            known = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(known, pa.string()), *(pa.array([counts[k][u] for u in known], pa.int64()) for k in (0, 1))],
                names=["unit", "clean", "toxic"])

    rows = (
        sample.select(F.col("label").cast("int"), "text").mapInArrow(count, "unit string, clean long, toxic long")
        .groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 2").orderBy(F.desc(F.col("clean") + F.col("toxic")), "unit").limit(max_units).collect()
    )
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    # Toxic and clean share of each unit. Both are kept: next to 1, a share leaves no room for the other.
    shares: dict[str, tuple[float, float]] = {}
    for row in sorted(rows, key=lambda r: (len(r.unit), r.unit.endswith("$"))):
        rates, seen = (row.toxic / sizes.get(1, 1), row.clean / sizes.get(0, 1)), row.toxic + row.clean
        word = row.unit.removesuffix("$")
        stems = [s for s in reversed(units(word)[:-1]) if s in shares and s != row.unit]
        prior = shares[stems[0]] if stems else (0.5, 0.5)
        toxic, clean = ((seen * r / sum(rates) + PRIOR * p) / (seen + PRIOR) for r, p in zip(rates, prior))
        shares[row.unit] = toxic, clean
    return {u: float(np.log(toxic / clean)) for u, (toxic, clean) in shares.items()}


def _extreme_values(best: np.ndarray, words: np.ndarray) -> ExtremeValues:
    """The law with maximum likelihood for the best segments of clean texts."""
    def fitted(rate: float) -> tuple[float, float]:
        chance = len(best) / (words * np.exp(-rate * best)).sum()
        return len(best) * np.log(chance * rate) - rate * best.sum(), chance

    rate = max(np.geomspace(0.1, 5, 80), key=lambda r: fitted(r)[0])
    return ExtremeValues(float(rate), float(fitted(rate)[1]))


def evidence_of(measured: DataFrame, law: ExtremeValues) -> DataFrame:
    """``label`` and ``evidence`` of texts, from their ``words`` and the ``sums`` of all their segments."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column("sums"), batch.column("words").to_pylist())
            evidence = pa.array([law.weigh(sums.as_py(), words) for sums, words in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("label"), evidence], names=["label", "evidence"])

    return measured.select("label", "words", "sums").mapInArrow(weigh, "label int, evidence double")


def _logistic(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps with a slight ridge."""
    x, w = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - labels)) + 1e-2 * w
        curve = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(w[0], 1e-3)), float(w[1])


def train_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    *,
    fit_documents: int = 6000,
    max_units: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """A model learnt from at most ``fit_documents`` labelled documents.

    ``labelled`` has an ``id`` and a ``label`` of 1 (toxic) or 0. Two thirds of
    the documents give the log-odds of up to ``max_units`` words and stems;
    the rest, which these have not seen, the laws of chance segments and the
    scale of the score; the log-odds are then taken from all of them. Without labelled documents nothing counts as toxic.
    """
    staging = Staging(docs.sparkSession, checkpoint_root(docs.sparkSession))
    sample = staging.stage(sampled_texts(docs, labelled, fit_documents, id_col, text_col), "sample")
    calibrates = F.pmod(F.xxhash64(F.lit(31), "id"), F.lit(3)) == 0
    model = ToxicityModel(_log_odds(sample.where(~calibrates), max_units))

    def best_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([max((s for *_, s in f), default=0.0) for _, f, _ in found], pa.float64()),
                pa.array([once for *_, once in found], pa.list_(pa.float64()))],
                names=["label", "words", "best", "sums"])

    # Only a few numbers a text are collected; its segments, which can be many, stay stored.
    measured = staging.stage(
        sample.where(calibrates).select(F.col("label").cast("int"), "text")
        .mapInArrow(best_segment, "label int, words long, best double, sums array<double>"), "measured")
    once = F.coalesce(F.array_max("sums"), F.lit(0.0)).alias("once")
    held_back = measured.select("label", "words", "best", once).orderBy("label", "words", "best", "once").collect()
    # The laws and the scale come from words not fitted on these texts; then all texts count for the words.
    model = ToxicityModel(_log_odds(sample, max_units))
    clean = [r for r in held_back if r.label == 0 and r.words]
    if not clean or len(clean) == len(held_back):
        staging.cleanup()
        return model
    words = np.array([r.words for r in clean], float)
    model.all_words = _extreme_values(np.array([r.best for r in clean]), words)
    model.once = _extreme_values(np.array([r.once for r in clean]), words)
    weighed = evidence_of(measured, model.once).orderBy("label", "evidence").collect()
    staging.cleanup()
    labels, share = np.array([r.label for r in weighed], float), label_share(labelled)
    weights = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    model.slope, model.offset = _logistic(np.array([r.evidence for r in weighed]), labels, weights)
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A text's ``score`` (0 to 1) and its toxic ``passages``, as a struct.

    A passage has its ``first_word``, ``end_word`` (exclusive, counted over
    white space) and ``surprise``. Whole texts are scanned. Null and empty
    texts have no passage and a low score.
    """
    passage = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("surprise", pa.float64())])

    @F.arrow_udf("score double, passages array<struct<first_word: long, end_word: long, surprise: double>>")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.evidence(text.as_py()) for text in texts]
        passages = [[dict(zip(("first_word", "end_word", "surprise"), p)) for p in ps] for _, ps in found]
        return pa.StructArray.from_arrays(
            [pa.array(model.score(np.array([e for e, _ in found], np.float64))), pa.array(passages, pa.list_(passage))],
            names=["score", "passages"])

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` and ``passages`` of every row, beside the id column; repeated rows are repeated."""
    return docs.select(id_col, toxicity_of(F.col(text_col), model).alias("found")).select(id_col, "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """The rows whose text is more likely clean than toxic, unchanged."""
    return docs.where(toxicity_of(F.col(text_col), model)["score"] < 0.5)
