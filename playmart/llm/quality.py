"""A positive-unlabelled (PU) quality classifier trained on trusted documents and the corpus.

The corpus mixes good (positive) and bad (negative) text, with an unknown positive class prior π.
If a and b are the mean scores of the trusted documents and the corpus, the risk is estimated by

    π (1 - a) + max(0, b - π a),

the non-negative risk with the sigmoid loss (Kiryo et al., NeurIPS 2017). Clamping at zero stops the
model from driving the risk negative by overfitting the trusted documents. Each training step,
including its estimate of π, is one pass over the materialized features of all documents.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from playmart.llm import arrays
from playmart.llm.quality_features import (
    NUM_MEASURES,
    NUM_WORD_BUCKETS,
    extract_features,
)
from playmart.llm.sums import sum_over_rows
from playmart.llm.texts import Texts, apply_text_udf
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize

_NUM_WEIGHTS = 1 + 3 * NUM_MEASURES + NUM_WORD_BUCKETS
# The margin histogram has as many bins as there are weights, so all sums fit into one matrix.
_MARGIN_BIN_EDGES = np.linspace(-12, 12, _NUM_WEIGHTS - 1)
_MIN_STDDEV = 0.02
# The model overfits its labelled positives, which would bias the estimate of π low. So π is
# estimated on a holdout set (`_WITNESS`): trusted documents treated as unlabelled in training.
_UNLABELLED, _TRUSTED, _WITNESS = range(3)
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on hashed word features and text measures standardised on trusted texts.

    Attributes:
        centre, spread: The mean and standard deviation of each measure among the trusted texts.
        prior: The estimated fraction of good documents in the corpus.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix from raw features.

        Each measure gets a slope term and two tail terms, as either extreme can signal low quality.
        """
        z_scores = (features[:, :NUM_MEASURES] - self.centre) / self.spread
        tails = (np.tanh(np.maximum(sign * z_scores - 1.5, 0) / 2) for sign in (1, -1))
        word_features = features[:, NUM_MEASURES:] - NUM_WORD_BUCKETS**-0.5
        return np.hstack(
            [np.ones((len(z_scores), 1)), np.tanh(z_scores / 6), *tails, word_features]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row of features; higher is better."""
        terms = np.multiply(self.inputs(features), self.weights, order="C")
        return _sigmoid(terms.sum(axis=1))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    steps: int = 10,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on all of `docs`, using those with a `doc_id` in `trusted` as positives.

    The trusted documents should be a representative sample of the good ones. If `prior` is not
    given, it is re-estimated at every step. The regularisation strength is `l2_penalty` divided by
    the number of trusted documents. With no trusted documents, the model scores every text 0.5.
    """
    examples = docs.select(
        col("doc_id").cast("long"),
        apply_text_udf(
            lambda texts: arrays.matrix_to_binary_array(
                _extract_float16_features(texts)
            ),
            "binary",
        ).alias("features"),
    )
    trusted_ids = (
        trusted.select(col("doc_id").cast("long"))
        .distinct()
        .withColumn("known", lit(1))
    )
    is_holdout = lit(prior is None) & (
        pmod(xxhash64("features"), _HOLDOUT_MODULUS) == 0
    )
    role = (
        when(isnull("known"), _UNLABELLED)
        .when(is_holdout, _WITNESS)
        .otherwise(_TRUSTED)
    )
    flagged = lookup_join(examples, trusted_ids, ["doc_id"])
    examples = materialize(flagged.select("features", role.alias("role")))

    num_trusted, mean, stddev = _compute_trusted_stats(examples)
    model = QualityModel(mean, stddev, np.zeros(_NUM_WEIGHTS), prior or 0.5)
    if num_trusted == 0:
        return model
    l2_penalty /= num_trusted
    model = replace(
        model, weights=_Sums.of(examples, model).discriminant(_NUM_WEIGHTS * l2_penalty)
    )
    for _ in range(steps):
        sums = _Sums.of(examples, model)
        current_prior = prior or sums.estimate_prior()
        model = replace(
            model,
            weights=sums.step(model.weights, current_prior, l2_penalty),
            prior=current_prior,
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a 0-1 `score` based only on the row's text, treating null as empty."""
    score = apply_text_udf(
        lambda texts: pa.array(
            model.scores(_extract_float16_features(texts).astype(float))
        ),
        "double",
    )
    return docs.select("doc_id", score.alias("score"))


def _extract_float16_features(texts: Texts) -> np.ndarray:
    return extract_features(texts).astype(np.float16)


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = arrays.binary_array_to_matrix(
        batch["features"], np.float16, NUM_MEASURES + NUM_WORD_BUCKETS
    )
    return features.astype(float), batch["role"].to_numpy()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_trusted_stats(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        features, roles = _unpack_batch(batch)
        measures = features[roles != _UNLABELLED, :NUM_MEASURES]
        sums += [(measures**power).sum(axis=0) for power in range(3)]

    sums = sum_over_rows(examples, accumulate, (3, NUM_MEASURES))
    mean, mean_square = sums[1:] / max(sums[0, 0], 1)
    return sums[0, 0], mean, np.sqrt(np.maximum(mean_square - mean**2, _MIN_STDDEV**2))


@dataclass(frozen=True)
class _Side:
    """Score statistics for one set of examples: trusted, holdout or the whole corpus.

    Attributes:
        score, gradient: The mean score and its gradient with respect to the weights.
        above: The cumulative fraction of documents per margin bin, from the highest bin down.
    """

    count: float
    score: float
    gradient: np.ndarray
    above: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> "_Side":
        histogram, scores, gradient = sums
        count = histogram.sum()
        return cls(
            count,
            scores.sum() / count,
            gradient / count,
            histogram[::-1].cumsum() / count,
        )


@dataclass(frozen=True)
class _Sums:
    """The aggregate statistics needed for one training step."""

    trusted: _Side
    witnesses: _Side
    corpus: _Side
    curvature: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, model: QualityModel) -> "_Sums":
        def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
            features, roles = _unpack_batch(batch)
            inputs = model.inputs(features)
            margins = inputs @ model.weights
            scores = _sigmoid(margins)
            bins = np.searchsorted(_MARGIN_BIN_EDGES, margins)
            gradients = inputs * (scores * (1 - scores))[:, None]
            selectors = (roles == _TRUSTED, roles == _WITNESS, slice(None))
            for subset_sums, selector in zip(np.split(sums[:9], 3), selectors):
                subset_sums[0] += np.bincount(bins[selector], minlength=_NUM_WEIGHTS)
                subset_sums[1] += np.bincount(
                    bins[selector], scores[selector], _NUM_WEIGHTS
                )
                subset_sums[2] += gradients[selector].sum(axis=0)
            sums[9:] += gradients.T @ inputs

        sums = sum_over_rows(examples, accumulate, (9 + _NUM_WEIGHTS, _NUM_WEIGHTS))
        trusted, holdout, corpus = np.split(sums[:9], 3)
        if not (trusted.any() and holdout.any()):
            trusted = holdout = trusted + holdout
        return cls(
            *map(_Side.of, (trusted, holdout, corpus)), sums[9:] / corpus[0].sum()
        )

    def discriminant(self, l2_penalty: float) -> np.ndarray:
        """Return initial weights from a linear discriminant of the trusted and corpus means.

        The sums must have been computed with all-zero weights.
        """
        means = 4 * self.corpus.gradient
        covariance = 4 * self.curvature - np.outer(means, means)
        mean_diff = 4 * self.trusted.gradient - means
        weights = np.linalg.solve(
            covariance + l2_penalty * np.eye(_NUM_WEIGHTS), mean_diff
        )
        weights *= 1.5 / max(np.sqrt(abs(weights @ covariance @ weights)), 1e-3)
        weights[0] += 2 - weights @ means
        return weights

    def estimate_prior(self) -> float:
        """Estimate π as the corpus-to-holdout tail ratio where its upper bound is lowest.

        Above a threshold that only positives pass, the fraction of the corpus is π times the
        fraction of the holdout set (Garg et al., NeurIPS 2021).
        """
        valid_bins = self.witnesses.above > 0
        holdout_tail = self.witnesses.above[valid_bins]
        corpus_tail = self.corpus.above[valid_bins]
        error_bound = 1.5 * (self.witnesses.count**-0.5 + self.corpus.count**-0.5)
        return float(
            min(
                (corpus_tail / holdout_tail)[
                    np.argmin((corpus_tail + error_bound) / holdout_tail)
                ],
                1.0,
            )
        )

    def step(self, weights: np.ndarray, prior: float, l2_penalty: float) -> np.ndarray:
        """Return the weights after a Gauss-Newton step on the risk.

        The step reduces the negative-class risk, b - π a, no further than zero.
        """
        positive_grad = prior * (l2_penalty * weights - self.trusted.gradient)
        negative_grad = self.corpus.gradient - prior * self.trusted.gradient
        hessian = self.curvature + prior * l2_penalty * np.eye(_NUM_WEIGHTS)
        positive_step, negative_step = -np.linalg.solve(
            hessian, np.column_stack([positive_grad, negative_grad])
        ).T
        negative_risk = (
            self.corpus.score
            - prior * self.trusted.score
            + negative_grad @ positive_step
        )
        step_size = np.clip(
            negative_risk / max(-negative_grad @ negative_step, np.finfo(float).eps),
            0,
            1,
        )
        return weights + positive_step + step_size * negative_step
