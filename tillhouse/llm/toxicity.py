"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Labeling functions (lexicons and patterns) vote on every document. A few labels are enough to mine more lexicons,
   in any language.
2. A generative label model estimates their accuracies and correlations from the votes on the whole corpus, and
   converts each vote pattern into a probability.
3. A linear classifier is trained on those probabilities. Because it also sees unlabeled documents, it learns terms
   that no labeling function covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bounded_sample, known_labels, map_texts
from tillhouse.llm.descent import Weights, minimize_adam, sigmoid
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.terms import (
    TermCounts,
    collect_term_counts,
    count_terms,
    select_discriminative_terms,
)
from tillhouse.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, mine_lexicons
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, scratch_scope

# Distinct vote patterns are collected to the driver, and there are at most 2 ** MAX_LABELING_FUNCTIONS of them.
MAX_LABELING_FUNCTIONS = 18

_ABSOLUTE_PENALTY, _SQUARE_PENALTY = 1.0, 0.5
_TRAINING_ROUNDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``vocabulary``, with the labeling functions and label model used to train it."""

    vocabulary: list[str]
    weights: np.ndarray
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text gets the lowest score."""
        vocabulary = pa.array(self.vocabulary, pa.string())
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            matrix, _ = count_terms(texts, vocabulary)
            return pa.array(
                sigmoid(
                    bias
                    + matrix.per_text(
                        weights[matrix.terms] * _normalize_term_counts(matrix)
                    )
                )
            )

        return map_texts(score_batch, "double", text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labeling_fns: LabelingFunctions = LabelingFunctions(LEXICONS, PATTERNS),
    max_mined_lexicons: int = 6,
    max_documents: int = 20_000,
    max_bytes: int = 48 << 20,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a model from a corpus and ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean), which may be empty.

    The label model is fitted on every row, including duplicates. Lexicon mining and classifier training use
    deterministic samples of at most ``max_documents`` whole documents and ``max_bytes`` of text. The classifier uses
    up to ``max_terms`` terms in addition to those of the labeling functions. Null labels are ignored, and the maximum
    is used when a document has several.
    """
    if not 0 < len(labeling_fns.names) <= MAX_LABELING_FUNCTIONS - max_mined_lexicons:
        raise ValueError(
            f"there must be a voter, and at most {MAX_LABELING_FUNCTIONS} with the mined ones"
        )
    docs = docs.select("doc_id", "text")
    with scratch_scope(docs.sparkSession):
        labeled_sample = bounded_sample(docs, max_documents, max_bytes, labels)
        candidates = select_discriminative_terms(labeled_sample, max_terms)
        mined = mine_lexicons(
            *collect_term_counts(labeled_sample, candidates),
            candidates,
            max_mined_lexicons,
        )
        labeling_fns = LabelingFunctions(
            {**labeling_fns.lexicons, **mined}, labeling_fns.patterns
        )
        gold_labels = known_labels(labels)
        label_model = _fit_corpus_label_model(docs, gold_labels, labeling_fns)

        # Use the gold label where there is one, and fall back to the label model's posterior.
        posterior = map_texts(
            lambda texts: pa.array(label_model.posterior(labeling_fns.vote(texts))),
            "double",
        )
        sample = lookup_join(
            bounded_sample(docs, max_documents, max_bytes),
            gold_labels,
            "doc_id",
            "left",
        )
        sample = materialize(
            sample.withColumn("label", F.coalesce("label", posterior)), "sample"
        )
        vocabulary = sorted(
            {*labeling_fns.terms, *select_discriminative_terms(sample, max_terms)}
        )
        weights, bias = _fit_classifier(
            *collect_term_counts(sample, vocabulary), len(vocabulary)
        )
    selected = np.flatnonzero(weights > 1e-3)
    return ToxicityModel(
        [vocabulary[term] for term in selected],
        weights[selected],
        bias,
        labeling_fns,
        label_model,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, computed only from each row's full ``text``.

    Null and empty texts get the lowest score. Duplicate rows and null ids are preserved. Empty input returns no
    rows.
    """
    return docs.withColumn("toxicity", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _fit_corpus_label_model(
    docs: DataFrame, gold_labels: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    votes = docs.select(
        "doc_id",
        map_texts(lambda texts: pa.array(labeling_fns.vote(texts)), "bigint").alias(
            "ballot"
        ),
    )
    is_toxic = F.col("label") >= 0.5
    count_exprs = [
        F.count_if(~is_toxic),
        F.count_if(is_toxic),
        F.count_if(is_toxic.isNull()),
    ]
    vote_counts = (
        lookup_join(votes, gold_labels, "doc_id", "left")
        .groupBy("ballot")
        .agg(*count_exprs)
    )
    vote_counts = np.array(sorted(vote_counts.collect()), np.int64).reshape(-1, 4)
    return fit_label_model(
        vote_counts[:, 0], vote_counts[:, 1:], len(labeling_fns.names)
    )


def _normalize_term_counts(matrix: TermCounts) -> np.ndarray:
    """Normalize counts by the cube root of text length, so sustained abuse flags a long text but one word doesn't."""
    return 15 * matrix.counts / np.cbrt(matrix.n_words[matrix.texts] + 10)


def _fit_classifier(
    matrix: TermCounts, posteriors: np.ndarray, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression on soft labels. Weights are squared parameters, so no term offsets another.

    Labeling functions produce more false negatives than false positives. After each round, any text not known to be
    clean is therefore relabeled with the classifier's score if that exceeds its posterior (self-training).
    """
    features, targets = _normalize_term_counts(matrix), posteriors

    def predict_proba(params: Weights) -> np.ndarray:
        return sigmoid(
            params["bias"]
            + matrix.per_text((params["roots"] ** 2)[matrix.terms] * features)
        )

    def compute_gradients(params: Weights) -> Weights:
        errors = predict_proba(params) - targets
        roots = params["roots"]
        weight_grad = np.bincount(
            matrix.terms, errors[matrix.texts] * features, num_terms
        )
        return {
            "roots": 2
            * roots
            * (weight_grad + _ABSOLUTE_PENALTY + _SQUARE_PENALTY * roots**2),
            "bias": errors.sum(),
        }

    for _ in range(_TRAINING_ROUNDS):
        fitted = minimize_adam(
            {"roots": np.full(num_terms, 0.3), "bias": np.array(-3.0)},
            compute_gradients,
            steps=300,
            rate=0.1,
        )
        targets = np.where(
            posteriors > 0, np.maximum(posteriors, predict_proba(fitted)), 0
        )
    return fitted["roots"] ** 2, float(fitted["bias"])
