"""Supervised text quality classification using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed text features. Good text forms a tight cluster
surrounded by low-quality text, so the decision boundary must be quadratic rather than linear.
Covariance shrinkage (Friedman, "Regularized discriminant analysis", 1989) keeps the fit stable
with few examples or constant features.
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from screentide.functions.expressions import named, quoted
from screentide.llm.arrays import iter_text_bytes
from screentide.llm.tasks import arrow_column
from screentide.operators.combining import join_lookup

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "symbols": "#*$%&|<>",
    "stops": ".,",
    "exclamations": "!?",
    "line_ends": "\n",
}
_BYTE_CLASS_TABLE = np.int64(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)

FEATURE_NAMES = (
    "log_words",
    "log_word_bytes",
    "brevity",
    "new_words",
    "new_pairs",
    *_CHARACTER_CLASSES,
)

_MIN_VARIANCE = 1e-6


def _count_text_features(text: bytes) -> tuple[int, ...]:
    words = text.split()
    char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE
    )
    return (
        len(text),
        len(words),
        len(set(words)),
        len(set(pairwise(words))),
        *char_counts,
    )


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Compute variance-stabilised features: log for sizes, arcsine square root for ratios."""
    counts = np.array(
        [_count_text_features(text) for text in iter_text_bytes(texts)], float
    )
    n_bytes, n_words, unique_words, unique_bigrams, *char_counts = counts.reshape(
        -1, 4 + len(_CHARACTER_CLASSES)
    ).T
    ratios = [
        1 / (n_words + 1),
        (unique_words + 1) / (n_words + 1),
        (unique_bigrams + 1) / np.maximum(n_words, 1),
        *(count / (n_bytes + 1) for count in char_counts),
    ]
    log_sizes = [np.log1p(n_words), np.log((n_bytes + 1) / (n_words + 1))]
    return np.column_stack([*log_sizes, *np.arcsin(np.sqrt(ratios))])


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    values = _compute_feature_matrix(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(FEATURE_NAMES)), values
    )


def extract_text_features(text_column: str = "text") -> Column:
    """Return an array of features computed over the full text, in `FEATURE_NAMES` order.

    Values are always finite. Null is treated as empty text.
    """
    return arrow_column(_compute_feature_arrays, "array<double>", text_column)


class Gaussian(NamedTuple):
    """The mean, covariance Cholesky factor and log prior of one class."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted model. Covariances are factorised once, and tasks receive only the factors."""

    bad: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score_statistics(self, features_column: str = "statistics") -> Column:
        """Return a quality score from 0 to 1 for a column produced by `extract_text_features`."""

        def score_batch(feature_arrays: pa.Array) -> pa.Array:
            features = (
                feature_arrays.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            )
            return pa.array(self.probabilities(features))

        return arrow_column(score_batch, "double", features_column)

    def score_text(self, text_column: str = "text") -> Column:
        """Return a quality score from 0 to 1 for a text column. Null is treated as empty text."""
        return arrow_column(
            lambda texts: pa.array(self.probabilities(_compute_feature_matrix(texts))),
            "double",
            text_column,
        )


def attach_labels(
    rows: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Inner-join rows to their binary (0 or 1) labels, adding a `label` column.

    Null IDs and other label values are ignored. Labels are deduplicated, and a row with
    conflicting labels is returned once per label.
    """
    id_labels = labels.selectExpr(quoted(id_column), f"{quoted(label_column)} AS label")
    valid_labels = id_labels.where("label IN (0, 1)").distinct()
    return join_lookup(rows.drop("label"), valid_labels, [id_column], "inner")


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum all pairwise products of (1, *statistics) per label in a single aggregation."""
    terms = ["1D", *(f"statistics[{index}]" for index in range(len(FEATURE_NAMES)))]
    rows, columns = np.triu_indices(len(terms))
    sums = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    totals = (
        examples.where("label IN (0, 1)")
        .groupBy("label")
        .agg(*named(sums=f"array({sums})"))
    )
    for label, values in totals.collect():
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.02, shrinkage: float = 0.02
) -> DiscriminantModel:
    """Fit a model to all `examples`, which have `statistics` and a `label` of 0 (bad) or 1 (good).

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards
    the overall variances by `shrinkage`, or more if the class has few examples. If either class
    has no examples, every text's score is the smoothed fraction of good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling lies from 0 to 1, and shrinkage above 0 and up to 1.")
    moments = _compute_moments(examples)
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        moments = np.stack([total_moments, total_moments])
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(
        _mean_and_covariance(total_moments)[1].diagonal() + _MIN_VARIANCE
    )
    classes = []
    for count, prior, mean, covariance in zip(
        moments[:, 0, 0], priors, means, covariances
    ):
        blended = (1 - pooling) * covariance + pooling * pooled
        class_shrinkage = max(
            shrinkage, len(FEATURE_NAMES) / (len(FEATURE_NAMES) + count)
        )
        factor = np.linalg.cholesky(
            (1 - class_shrinkage) * blended + class_shrinkage * variances
        )
        classes.append(Gaussian(mean, factor, float(np.log(prior))))
    return DiscriminantModel(*classes)


def keep_good_documents(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Train on the labelled documents, then keep all documents scoring at least `threshold`.

    Scores depend only on the text, so rows with null or duplicate IDs are scored normally.
    No text is shuffled.
    """
    features = extract_text_features(text_column).alias("statistics")
    document_features = documents.select(col(quoted(id_column)), features)
    model = fit_discriminant(
        attach_labels(document_features, labels, id_column, label_column)
    )
    return documents.where(model.score_text(text_column) >= threshold)
