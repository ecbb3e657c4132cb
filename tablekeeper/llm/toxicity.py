"""Toxicity scoring with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of toxic and harmless text. Given the class prior, the risk on the harmless class can be
estimated by subtracting the loss of the confirmed toxic examples treated as negatives. Overfitting can drive that
estimate below zero, in which case training takes a gradient ascent step (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Every document belongs to the unlabelled set. Documents are grouped by term set, and at each gradient descent step Spark
aggregates the risk and its gradient over all groups. Only these per-term sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from tablekeeper.llm.additive import sigmoid
from tablekeeper.llm.batches import (
    Tokens,
    extract_letter_words,
    build_list_array,
    rebatch_by_text_size,
    flatten_tokens,
)
from tablekeeper.llm.frames import shuffle_cleanup, sample_documents, sanitize_text
from tablekeeper.operators.skew import estimate_size_bytes
from tablekeeper.session import materialize

_STEM_LENGTH = 5
# A term is frequent in a text if it occurs at least once per this many words.
_FREQUENT_TERM_INTERVAL = 200
# Minimum log-likelihood ratio for a term to count as overrepresented in the positive examples relative to the corpus.
_MIN_EVIDENCE = 4.0
_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit for positive examples, and gradient descent hyperparameters.

    ``sparsity`` is the L1 penalty per unit of weight, on the scale of a single example's loss.
    """

    max_examples: int = 20_000
    steps: int = 40
    learning_rate: float = 0.5
    sparsity: float = 0.3


class Risk(NamedTuple):
    """The estimated risk on the ``harmless`` class, and the gradients of the harmless and toxic risks.

    Each gradient has one entry per term weight, followed by one for the bias.
    """

    harmless: float
    harmless_gradient: np.ndarray
    toxic_gradient: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds of toxicity are ``bias`` plus the ``weights`` of the ``terms`` in a text."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(_match_terms(texts, self.terms).total(self.weights) + self.bias)


def train_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``), where ``prior`` is the fraction of toxic documents.

    ``positive_ids`` holds the ``doc_id`` of confirmed toxic documents; null, duplicate and unknown ids are ignored.
    Duplicate rows in ``docs`` count once per occurrence. The features are all words and stems that are significantly
    overrepresented in the positive examples. With no examples or no such terms, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the share of toxic documents must lie between 0 and 1")
    matched_ids = materialize(
        docs.select("doc_id")
        .distinct()
        .join(positive_ids.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize(
        sample_documents(matched_ids, config.max_examples).withColumn(
            "example", lit(True)
        )
    )
    texts = (
        docs.select("doc_id", sanitize_text())
        .join(broadcast(sample), "doc_id", "left")
        .fillna(False, "example")
    )
    num_docs, num_examples = texts.agg(count("*"), count_if("example")).first()

    with shuffle_cleanup(docs.sparkSession):
        terms = (
            _select_predictive_terms(texts, num_examples / num_docs, prior)
            if num_examples
            else pa.array([], pa.string())
        )
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), float(np.log(prior / (1 - prior))))
    risk_fn = partial(
        corpus_risk, _build_term_sets(texts, terms, 1 / num_docs, prior / num_examples)
    )
    weights, bias = fit_positive_unlabelled(
        risk_fn, len(terms), prior, num_examples, config
    )
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for each row of ``docs`` (``doc_id``, ``text``).

    A term contributes regardless of its position or the text length. Null and empty texts have no terms and get the
    lowest score. A score of exactly 0.5 counts as toxic. Duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output.
    """

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.probabilities(batch["text"]) for batch in batches])
        )

    return docs.select("doc_id", predict_toxicity(sanitize_text()).alias("score"))


def corpus_risk(term_sets: DataFrame, values: np.ndarray) -> Risk:
    """Compute the logistic risk and its gradients at ``values``, the term weights followed by the bias.

    Each row of ``term_sets`` holds a set of term indices (``terms``), the fraction of the corpus with exactly that set
    (``unlabelled``), and the fraction of positive examples with that set multiplied by the prior (``toxic``).
    """
    bias_index = len(values) - 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the bias holds the harmless risk itself.
        sums = np.zeros((2, len(values) + 1))
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            codes = batch["terms"].flatten().to_numpy()
            logits = (
                np.bincount(row_indices, values[codes], len(batch)) + values[bias_index]
            )
            toxic = batch["toxic"].to_numpy()
            harmless = batch["unlabelled"].to_numpy() - toxic
            for total, logit_grads in zip(
                sums, (harmless * sigmoid(logits), -toxic * sigmoid(-logits))
            ):
                total[:-1] += np.append(
                    np.bincount(codes, logit_grads[row_indices], bias_index),
                    logit_grads.sum(),
                )
            sums[0, -1] += harmless @ np.logaddexp(0, logits)
        yield pa.record_batch(
            [np.arange(sums.shape[1]), *sums], ["entry", "harmless", "toxic"]
        )

    sums = term_sets.mapInArrow(
        compute_partial_sums, "entry bigint, harmless double, toxic double"
    ).groupBy("entry")
    _, harmless, toxic = map(
        np.asarray, sums.sum("harmless", "toxic").toArrow().sort_by("entry").columns
    )
    return Risk(harmless[-1], harmless[:-1], toxic[:-1])


def fit_positive_unlabelled(
    risk_fn: Callable[[np.ndarray], Risk],
    terms: int,
    prior: float,
    num_examples: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that minimise the non-negative PU risk.

    Each step scans the corpus's term sets, so this runs Adam for a few steps with a high, linearly decaying rate.
    """
    values = np.append(np.zeros(terms), np.log(prior / (1 - prior)))
    momentum = np.zeros_like(values)
    variance = np.zeros_like(values)
    for step in range(1, config.steps + 1):
        risk = risk_fn(values)
        gradient = (
            risk.harmless_gradient + risk.toxic_gradient
            if risk.harmless >= 0
            else -risk.harmless_gradient
        )
        gradient[:-1] += config.sparsity * prior / num_examples
        momentum += 0.5 * (gradient - momentum)
        variance += 0.2 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.5**step) / (np.sqrt(variance / (1 - 0.8**step)) + 1e-12)
        )
        values = (
            values - config.learning_rate * (1 - (step - 1) / config.steps) * direction
        )
        values[:-1] = np.maximum(values[:-1], 0)
    return values[:-1], float(values[-1])


def _append_suffix(terms: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(terms, suffix, "")


def _extract_terms(texts: pa.Array) -> Tokens:
    """Extract each text's distinct words and stems (suffix ``-``). Frequent terms also appear with the suffix ``+``."""
    words = extract_letter_words(texts)
    stems = _append_suffix(
        pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH), "-"
    )
    stems = pc.if_else(
        pc.greater(pc.utf8_length(words.vocabulary), _STEM_LENGTH), stems, ""
    )
    interleaved = pa.concat_arrays([words.vocabulary, stems]).take(
        np.arange(2 * len(stems)).reshape(2, -1).T.ravel()
    )
    terms, term_counts = words.replaced_by(
        flatten_tokens(build_list_array(np.full(len(stems), 2), interleaved))
    ).distinct()
    is_frequent = term_counts * _FREQUENT_TERM_INTERVAL >= words.counts()[terms.owners]
    vocab_indices, codes = np.unique(terms.codes[is_frequent], return_inverse=True)
    return Tokens(
        pa.concat_arrays(
            [
                terms.vocabulary,
                _append_suffix(terms.vocabulary.take(vocab_indices), "+"),
            ]
        ),
        np.append(terms.codes, len(terms.vocabulary) + codes),
        np.append(terms.owners, terms.owners[is_frequent]),
        terms.texts,
    )


def _match_terms(texts: pa.Array, terms: pa.Array) -> Tokens:
    """Return the distinct ``terms`` that occur in each text."""
    tokens = _extract_terms(texts)
    indices = (
        pc.index_in(tokens.vocabulary, terms).fill_null(-1).to_numpy()[tokens.codes]
    )
    return Tokens(
        terms, indices[indices >= 0], tokens.owners[indices >= 0], tokens.texts
    ).distinct()[0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        terms = _extract_terms(batch["text"])
        example_codes = terms.codes[np.asarray(batch["example"])[terms.owners]]
        counts = [
            np.bincount(codes, minlength=len(terms.vocabulary))
            for codes in (terms.codes, example_codes)
        ]
        yield pa.record_batch(
            [terms.vocabulary, *counts], ["term", "documents", "examples"]
        )


def _select_predictive_terms(
    texts: DataFrame, example_fraction: float, prior: float
) -> pa.Array:
    """Select terms that predict toxicity, using corpus-wide document frequencies. The sample bounds their number.

    A term that occurs only in toxic text has a lift of 1 / prior in the positive examples relative to the corpus, and a
    neutral term has a lift of 1. The selection threshold is the geometric mean of the two.
    """
    counts = texts.select("text", "example").mapInArrow(
        _count_terms, "term string, documents bigint, examples bigint"
    )
    observed = F.sum("examples")
    expected = F.sum("documents") * example_fraction
    evidence = when(
        observed >= expected / prior**0.5,
        observed * log(observed / expected) - observed + expected,
    )
    selected = (
        counts.groupBy("term")
        .agg(evidence.alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    return pa.array(
        sorted(row.term for row in materialize(selected).collect()), pa.string()
    )


def _build_term_sets(
    texts: DataFrame, terms: pa.Array, doc_weight: float, example_weight: float
) -> DataFrame:
    """Build the input of :func:`corpus_risk`, coalesced to a partition count that suits its size."""

    def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            matches = _match_terms(batch["text"], terms)
            yield pa.record_batch(
                {
                    "example": batch["example"],
                    "terms": build_list_array(matches.counts(), matches.codes),
                }
            )

    weights = (count("*") * doc_weight).alias("unlabelled"), (
        count_if("example") * example_weight
    ).alias("toxic")
    term_sets = texts.select("text", "example").mapInArrow(
        encode_terms, "example boolean, terms array<bigint>"
    )
    term_sets = materialize(term_sets.groupBy("terms").agg(*weights))
    return term_sets.coalesce(estimate_size_bytes(term_sets) // _BYTES_PER_TASK + 1)
