"""Toxicity grades by ordinal regression over sparse word features.

A cumulative-link model gives a text one score, the weighted share of its words,
and compares it with ordered thresholds: ``P(grade > k) = sigmoid(score - t_k)``.
All thresholds share the word weights, so a grade with few examples still
profits from the others.  The expected severity is the sum of these
probabilities.

The model is fitted on a bounded sample of labelled texts; every text is scored.
Scoring is a projection with one small broadcast: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.words import hashed_words, mix, rows_of, text_blocks
from fleetlake.sources.tables import read_table

#: Labelled texts that a model is fitted on at most.
SAMPLE_ROWS = 8_000
#: Labelled texts that a word must occur in to get a weight.
MIN_TEXTS = 2
#: Pulls of the weights towards zero to choose from, on texts held out from fitting.
PENALTIES = (1e-2, 1e-3, 1e-4, 1e-5, 1e-6)
#: Words whose standing is below this share of the best word's add nothing to a score.
LEAST_STANDING = 1e-3
#: Texts are copies if one of these groups of smallest word hashes agrees: likely from about 0.8 alike on.
_COPY_GROUPS, _COPY_SIZE = 8, 6
_COPY_FACTORS = mix(np.arange(1, _COPY_GROUPS * _COPY_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
_FEATURES = "grade int, words binary, shares binary"
_SCORES = "doc_id long, severity double, grade int"


@dataclass(frozen=True)
class GradeModel:
    """Sorted word hashes with their weights, and increasing thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def word_shares(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word of each text with its feature value."""
    if not len(hashes):
        return rows[:0], hashes, np.zeros(0, np.float32)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(rows)))
    sizes = np.bincount(rows)
    return rows[starts], hashes[starts], feature_values(counts, sizes[rows[starts]])


def feature_values(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One for being there, and more with the root of the word's share of the text."""
    return (1 + np.sqrt(100.0 * counts / np.maximum(sizes, 20))).astype(np.float32)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, bounds = hashed_words(block)
            rows, words, values = word_shares(hashes, rows_of(bounds))
            cuts = np.searchsorted(rows, np.arange(len(bounds)))
            pieces = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.last - block.first),
                    pa.array([words[a:b].tobytes() for a, b in pieces], pa.binary()),
                    pa.array([values[a:b].tobytes() for a, b in pieces], pa.binary()),
                ],
                names=["grade", "words", "shares"],
            )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _thresholds(free: np.ndarray) -> np.ndarray:
    """The first threshold plus positive gaps, so that thresholds stay in order."""
    return free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])


def _row_weights(grades: np.ndarray) -> np.ndarray:
    """Harmless and toxic texts weigh the same in total, however rare toxic ones are."""
    toxic = grades > 0
    return np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and ordered thresholds that fit the grades, by Adam on the penalised likelihood."""
    n_levels = int(grades.max())
    above = grades[:, None] > np.arange(n_levels)
    share = _row_weights(grades)[:, None]
    weights, free = np.zeros(n_columns), np.zeros(n_levels)
    parameters = [weights, free]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * weights[columns], minlength=len(grades))
        error = (_sigmoid(score[:, None] - _thresholds(free)) - above) * share
        by_threshold = -error.sum(0)
        gradient_free = np.concatenate([[by_threshold.sum()], by_threshold[::-1].cumsum()[::-1][1:] * np.exp(free[1:])])
        gradient_weights = np.bincount(columns, values * error.sum(1)[rows], minlength=n_columns) + penalty * weights
        for p, g, (m, v) in zip(parameters, (gradient_weights, gradient_free), moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return weights, _thresholds(free)


def chosen_penalty(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int, held_out: np.ndarray) -> float:
    """The penalty under which a model of the other texts grades the held-out ones best; the strongest one if either part lacks toxic texts."""
    toxic, fitted = grades > 0, ~held_out
    if not (toxic & held_out).any() or not (toxic & fitted).any():
        return PENALTIES[0]
    place = np.cumsum(fitted) - 1
    used = fitted[rows]
    share, losses = _row_weights(grades[held_out]), []
    for penalty in PENALTIES:
        weights, thresholds = fit_ordinal(place[rows[used]], columns[used], values[used], grades[fitted], n_columns, penalty, steps=100)
        score = np.bincount(rows, values * weights[columns], minlength=len(grades))[held_out]
        right = np.where(toxic[held_out], 1.0, -1.0) * (score - thresholds[0])
        losses.append(float((share * np.logaddexp(0, -right)).sum()))
    return PENALTIES[int(np.argmin(losses))]


def distinct_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One text of each group of near copies, in an order that only depends on the texts, and a hash of each."""
    least = [(words[:, None] * _COPY_FACTORS).min(0) if len(words) else np.zeros(len(_COPY_FACTORS), np.uint64) for words in texts]
    seen: set[tuple[int, bytes]] = set()
    kept = []
    for k in sorted(range(len(texts)), key=lambda k: (least[k].tobytes(), texts[k].tobytes())):
        groups = {(at, least[k][at : at + _COPY_SIZE].tobytes()) for at in range(0, len(_COPY_FACTORS), _COPY_SIZE)}
        if not groups & seen:
            kept.append(k)
        seen |= groups
    return np.array(kept, int), mix(np.array([least[k][0] for k in kept], np.uint64))


def marking_words(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n_columns: int) -> np.ndarray:
    """How surely each word's frequency differs between toxic and harmless texts, in standard errors."""
    n_toxic, n_harmless = max(1, toxic.sum()), max(1, (~toxic).sum())
    in_toxic = np.bincount(columns, toxic[rows], minlength=n_columns)
    in_all = np.bincount(columns, minlength=n_columns)
    share = in_all / len(toxic)
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_harmless)) + 1e-9
    return (in_toxic / n_toxic - (in_all - in_toxic) / n_harmless) / spread


def fit_grades(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit a model on ``doc_id, text`` documents and ``doc_id, grade`` labels, whole grades from 0.

    At most sample_rows labelled texts are used, an even share for each grade,
    chosen by a hash of the id; of near copies with the same grade one counts.  Every
    word in MIN_TEXTS of these gets a weight.  The surer a word's frequency differs
    between harmless and toxic texts, the less its weight is held back, and how much
    all are held back is chosen on held-out texts, so small samples are no special case.
    When labels only tell harmless (0) from toxic (1), toxic texts in which marking
    words are denser than in the median one become grade 2.

    Labels without an id or grade are left out, a null text counts as empty.
    Without texts above grade 0 the model finds every text harmless.
    """
    known = labels.selectExpr("cast(doc_id as long) labelled_id", "cast(grade as int) grade").where(
        "grade >= 0 and labelled_id is not null"
    )
    present = [row["grade"] for row in known.select("grade").distinct().collect()]
    harmless = GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 30.0))
    if max(present, default=0) == 0:
        return harmless
    share = max(1, sample_rows // len(present))
    chosen = reduce(
        DataFrame.unionAll,
        [known.where(F.col("grade") == g).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(share) for g in present],
    )
    # The chosen labels are sample_rows at most, so they may be broadcast.
    sample = documents.select(F.col("doc_id").alias("text_id"), "text").join(
        F.broadcast(chosen), F.col("text_id") == F.col("labelled_id")
    )
    found = sample.select("grade", "text").mapInArrow(_features, _FEATURES).collect()
    grades = np.array([row["grade"] for row in found], int)
    if not grades.any():
        return harmless
    words = [np.frombuffer(row["words"], np.uint64) for row in found]
    vocabulary, n_texts = np.unique(np.concatenate(words), return_counts=True)
    kept, hashes = [], []
    for grade in np.unique(grades):
        of_grade = np.flatnonzero(grades == grade)
        distinct, text_hashes = distinct_texts([words[k] for k in of_grade])
        kept.append(of_grade[distinct])
        hashes.append(text_hashes)
    texts = np.concatenate(kept)
    held_out = np.concatenate(hashes) % np.uint64(3) == 0
    grades, words = grades[texts], [words[k] for k in texts]
    values = np.concatenate([np.frombuffer(found[k]["shares"], np.float32) for k in texts]).astype(float)
    rows = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    columns = np.searchsorted(vocabulary, np.concatenate(words))
    marks = marking_words(rows, columns, grades > 0, len(vocabulary))
    marks[n_texts < MIN_TEXTS] = 0
    standing = marks**2 / max(1e-9, (marks**2).max(initial=0))
    if grades.max() == 1:
        density = np.bincount(rows, values * np.where(marks > 0, standing, 0)[columns], minlength=len(texts))
        grades[(grades == 1) & (density > np.median(density[grades == 1]))] = 2
    weighed = np.flatnonzero(standing >= LEAST_STANDING)
    place = np.full(len(vocabulary), -1)
    place[weighed] = np.arange(len(weighed))
    used = place[columns] >= 0
    scaled = values[used] * standing[columns[used]]
    features = rows[used], place[columns[used]], scaled, grades, len(weighed)
    weights, thresholds = fit_ordinal(*features, chosen_penalty(*features, held_out))
    return GradeModel(vocabulary[weighed], weights * standing[weighed], thresholds)


class Grader:
    """Scores columns of texts; most words have no weight, and a small table passes few of those to the exact search."""

    def __init__(self, model: GradeModel) -> None:
        self.model = model
        self.known = np.zeros(1 << 22, bool)
        self.known[model.words >> np.uint64(42)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected severity and most fitting grade of each text."""
        words, weights = self.model.words, self.model.weights
        found = [np.zeros((0, len(self.model.thresholds)))]
        for block in text_blocks(texts):
            hashes, bounds = hashed_words(block)
            sizes, rows = np.diff(bounds), rows_of(bounds)
            maybe = self.known[hashes >> np.uint64(42)]
            maybe[maybe] = np.isin(hashes[maybe], words)
            scores = np.zeros(len(sizes))
            if maybe.any():
                code = rows[maybe] * len(words) + np.searchsorted(words, hashes[maybe])
                code, counts = np.unique(code, return_counts=True)
                row, word = code // len(words), code % len(words)
                scores = np.bincount(row, feature_values(counts, sizes[row]) * weights[word], minlength=len(sizes))
            found.append(_sigmoid(scores[:, None] - self.model.thresholds))
        above = np.concatenate(found)
        return above.sum(1), (above > 0.5).sum(1)


def grade_texts(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Expected severity and most fitting grade of every ``doc_id, text`` row, repeated ones included.

    A null or empty text is scored as one without known words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(shared.value)
        for batch in batches:
            severities, grades = grader(batch.column(1))
            columns = [batch.column(0), pa.array(severities, pa.float64()), pa.array(grades, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "severity", "grade"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, _SCORES)


def harmless_texts(documents: DataFrame, model: GradeModel) -> DataFrame:
    """The rows, with all their columns, whose text is of grade 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(grader(batch.column(at))[1] == 0))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_grades(spark: SparkSession, data: str) -> DataFrame:
    """Severity of every document, to remove or review the worst ones first."""
    documents = read_table(spark, data, "documents")
    labels = read_table(spark, data, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return grade_texts(documents, fit_grades(documents, labels))
