"""Toxicity scoring with a factorization machine over hashed terms.

A text is represented as the set of its hashed words and word stems. Each term has a weight and a
small latent vector, and each pair of terms in a text contributes the dot product of their vectors.
This captures interactions that linear weights cannot: an insult combined with a mention of a group
can count for more than either does alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import make_batch_udf, flatten_lists, list_array
from shelfcast.llm.corpus import labelled_texts, text_hash
from shelfcast.llm.trees import sigmoid
from shelfcast.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Vocabulary,
    Words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    count_distinct_pairs,
)

STEM_BYTES = 4
# Number of steps between attempts to reactivate terms whose parameters are all 0.
RETRY_EVERY = 10


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_rows` caps the labelled sample; the penalties drive feature selection.

    Penalties are on the scale of a single document's loss. A term whose G statistic against the
    label is below `min_evidence` is penalized more: its weight or a factor is updated only if the
    corresponding gradient is at least that significant. The default corresponds to p = 0.001.
    """

    max_rows: int = 20_000
    min_evidence: float = 10.83
    factors: int = 4
    steps: int = 300
    weight_penalty: float = 0.2
    factor_penalty: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a global bias, plus a weight and a column of `factors` per term."""

    terms: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on `docs` using the `toxic` column of `labels`. Null labels are ignored.

        Sampling and hashing run in Spark. Texts are reduced to their distinct terms before they are
        collected to the driver.
        """
        sample_df = labelled_texts(docs, labels, "toxic", settings.max_rows)
        terms_udf = make_batch_udf(docs.sparkSession, _distinct_terms, "array<int>")
        sample_df = sample_df.select(
            text_hash(), "label", terms_udf("text").alias("terms")
        )
        return cls._from_terms(sample_df.toArrow().sort_by("text_hash"), settings)

    @classmethod
    def _from_terms(
        cls, texts: pa.Table, settings: ToxicitySettings
    ) -> "ToxicityModel":
        labels, (hashes, term_counts) = texts["label"].to_numpy(), flatten_lists(
            texts["terms"]
        )
        hashes = hashes.view(np.uint32)
        postings = np.repeat(np.arange(len(labels)), term_counts)[
            hashes.argsort(kind="stable")
        ]
        hashes, doc_freqs = np.unique(hashes, return_counts=True)
        g_stats = _g_statistic(
            np.add.reduceat(labels[postings], counts_to_offsets(doc_freqs)[:-1]),
            doc_freqs,
            labels,
        )
        z_thresholds = np.sqrt(settings.min_evidence) * (
            g_stats < settings.min_evidence
        )
        # A sum over n texts is at most sqrt(n) standard errors, so terms that fail this check stay 0.
        is_trainable = np.sqrt(doc_freqs) > z_thresholds
        postings = postings[np.repeat(is_trainable, doc_freqs)]
        doc_freqs = doc_freqs[is_trainable]
        z_thresholds = z_thresholds[is_trainable]
        vocab = Vocabulary(hashes[is_trainable].astype(np.int64))

        initial_factors = np.random.default_rng(0).normal(
            0, 0.05, (settings.factors, len(vocab))
        )
        prior_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
        model = cls(vocab, np.log([prior_odds]), np.zeros(len(vocab)), initial_factors)
        active_terms = model._descend(
            postings, doc_freqs, z_thresholds, labels, settings
        )
        vocab = Vocabulary(vocab.hashes[active_terms])
        return cls(
            vocab,
            model.bias,
            model.weights[active_terms],
            model.factors[:, active_terms],
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        doc_indices, term_hashes = _hash_terms(texts)
        positions, term_ids = self.terms.find(term_hashes)
        rows, columns, _ = count_distinct_pairs(doc_indices[positions], term_ids)
        margins, _ = _margins(
            self.bias, self.weights, self.factors, rows, columns, len(texts)
        )
        return pa.array(sigmoid(margins))

    def _descend(
        self, postings, doc_freqs, z_thresholds, labels, settings: ToxicitySettings
    ) -> np.ndarray:
        """Minimise logistic loss in place using proximal gradient descent with adaptive step sizes.

        `postings` holds document indices grouped by term, with `doc_freqs` entries per term. The L1
        penalties set the parameters of uninformative terms to exactly 0, so long texts do not
        accumulate noise. Zeroed terms are periodically reactivated if the errors are large enough
        to update them. Returns the indices of the terms with nonzero parameters.

        Each term's penalties are increased by `z_thresholds` standard errors of the corresponding
        gradient, so the many terms unrelated to the label do not overfit the sample.
        """
        parameters = (self.bias, self.weights, self.factors)
        penalties = (0.0, settings.weight_penalty, settings.factor_penalty)
        learning_rates = (0.5, 0.5, 0.1)
        sq_grad_sums = [np.zeros_like(param) for param in parameters]
        offsets = counts_to_offsets(doc_freqs)[:-1]
        active = np.arange(len(doc_freqs))
        rng = np.random.default_rng(1)
        terms_by_freq = np.argsort(-doc_freqs, kind="stable")
        bound_scale = 1 - z_thresholds / np.sqrt(doc_freqs)

        for step in range(settings.steps):
            if step % RETRY_EVERY == 0 and 2 * step < settings.steps:
                # All-zero factors give co-occurring terms no gradient, so reinitialize them for the
                # active terms and the N most frequent terms, doubling N each time.
                active = np.union1d(active, terms_by_freq[: 2 << step // RETRY_EVERY])
                zero_factor_terms = active[~self.factors[:, active].any(axis=0)]
                self.factors[:, zero_factor_terms] = rng.normal(
                    0, 0.05, (settings.factors, len(zero_factor_terms))
                )
            doc_indices = postings[concat_ranges(offsets[active], doc_freqs[active])]
            term_indices = np.repeat(np.arange(len(active)), doc_freqs[active])
            active_params = self.bias, self.weights[active], self.factors[:, active]
            margins, factor_sums = _margins(
                *active_params, doc_indices, term_indices, len(labels)
            )
            errors = sigmoid(margins) - labels

            if step % RETRY_EVERY == 0:
                error_scale = np.maximum(
                    penalties[2],
                    penalties[1] * np.abs(factor_sums).max(axis=0, initial=0),
                )
                grad_bounds = (
                    np.add.reduceat((np.abs(errors) * error_scale)[postings], offsets)
                    * bound_scale
                )
                active = np.union1d(
                    active, np.flatnonzero(grad_bounds >= penalties[1] * penalties[2])
                )

            doc_indices = postings[concat_ranges(offsets[active], doc_freqs[active])]
            active_offsets = counts_to_offsets(doc_freqs[active])[:-1]
            grad_sums, extra_penalties = np.empty(
                (2, 1 + len(factor_sums), len(active))
            )
            for grad_sum, extra_penalty, multiplier in zip(
                grad_sums, extra_penalties, (1, *factor_sums)
            ):
                doc_grads = (errors * multiplier)[doc_indices]
                grad_sum[:] = np.add.reduceat(doc_grads, active_offsets)
                extra_penalty[:] = z_thresholds[active] * np.sqrt(
                    np.add.reduceat(doc_grads**2, active_offsets)
                )
            gradients = (
                errors.sum(),
                grad_sums[0],
                grad_sums[1:] - grad_sums[0] * self.factors[:, active],
            )
            adjusted_penalties = (
                0.0,
                penalties[1] + extra_penalties[0],
                penalties[2] + extra_penalties[1:],
            )
            for param, indices, gradient, sq_grad_sum, penalty, learning_rate in zip(
                parameters,
                (0, active, active),
                gradients,
                sq_grad_sums,
                adjusted_penalties,
                learning_rates,
            ):
                sq_grad_sum[..., indices] = new_sq_grad_sum = (
                    0.97 * sq_grad_sum[..., indices] + gradient**2
                )
                step_size = learning_rate / np.sqrt(new_sq_grad_sum + 1)
                updated = param[..., indices] - step_size * gradient
                param[..., indices] = np.sign(updated) * np.maximum(
                    np.abs(updated) - step_size * penalty, 0
                )
            active = active[
                (self.weights[active] != 0) | self.factors[:, active].any(axis=0)
            ]
        return active


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score in [0, 1], computed solely from the row's full `text`.

    Null and empty texts score the same as a text with no known terms. A model trained without labels
    scores every row 0.1. Duplicate rows get the same score, and empty input produces an empty result.
    """
    score_udf = make_batch_udf(docs.sparkSession, model.scores, "double")
    return docs.withColumn("toxicity", score_udf("text"))


def _margins(
    bias,
    weights,
    factors,
    doc_indices: np.ndarray,
    term_indices: np.ndarray,
    num_docs: int,
) -> tuple:
    """Return the log odds and factor sums for each document.

    Pairwise interactions are computed as (square of sum - sum of squares) / 2.
    """
    factor_sums = [
        np.bincount(doc_indices, factor[term_indices], num_docs) for factor in factors
    ]
    adjusted_weights = weights - 0.5 * (factors**2).sum(axis=0)
    interactions = 0.5 * sum(factor_sum**2 for factor_sum in factor_sums)
    return (
        bias
        + np.bincount(doc_indices, adjusted_weights[term_indices], num_docs)
        + interactions,
        factor_sums,
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and 32-bit hashes for all words and for the stems of longer words."""
    words = Words.of(texts)
    long_word_indices = np.flatnonzero(words.byte_lengths > STEM_BYTES)
    stem_hashes = mix64(
        (words.first_bytes[long_word_indices] & LOW_BYTE_MASKS[STEM_BYTES])
        + GOLDEN_RATIO_64
    )
    term_hashes = np.concatenate([words.hashes, stem_hashes]) >> 32
    return np.concatenate(
        [words.owners, words.owners[long_word_indices]]
    ), term_hashes.view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    doc_indices, term_hashes, _ = count_distinct_pairs(*_hash_terms(texts))
    return list_array(
        term_hashes.astype(np.uint32).view(np.int32),
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _g_statistic(
    toxic_counts: np.ndarray, doc_freqs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the G statistic of terms found in `doc_freqs` texts, `toxic_counts` of them toxic."""

    def log_likelihood(positives, total):
        pos_term, neg_term, total_term = (
            n * np.log(np.maximum(n, 1)) for n in (positives, total - positives, total)
        )
        return pos_term + neg_term - total_term

    split_log_likelihood = log_likelihood(toxic_counts, doc_freqs) + log_likelihood(
        labels.sum() - toxic_counts, len(labels) - doc_freqs
    )
    return 2 * (split_log_likelihood - log_likelihood(labels.sum(), len(labels)))
