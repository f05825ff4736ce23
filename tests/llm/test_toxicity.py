"""Tests for toxicity classification. All toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tillhouse.llm.voters import LEXICONS, PATTERNS, LabelingFunctions

LABELS_SCHEMA = "doc_id bigint, label int"
KNOWN = ["idiot", "loser", "scum", "moron", "pathetic", "trash"]
UNLISTED = "quaxly"
FOREIGN_WORDS = ["zork", "vlim", "wrex", "yurg", "xant", "zwib"]


def generate_toxic_text(seed, words):
    return (
        f"{generate_text(seed, 40)} {' '.join(random.Random(seed).sample(words, 4))}!"
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on unlabeled English toxic text and on foreign toxic text that no labeling function covers."""
    texts = [generate_toxic_text(seed, FOREIGN_WORDS) for seed in range(40)] + [
        generate_text(seed, 44) for seed in range(40, 500)
    ]
    texts += [
        generate_toxic_text(seed, [*KNOWN, UNLISTED, UNLISTED])
        for seed in range(500, 560)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 250)]
    labels = create_df(
        spark, LABELS_SCHEMA, *labels, *labels[:5], (None, 1), (9001, None)
    )
    return train_toxicity_model(
        documents(spark, [*enumerate(texts), *edge_case_rows()]), labels
    )


def test_label_model_recovers_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    fire_rates = np.array([[0.1, 0.02, 0.05, 0.03], [0.7, 0.6, 0.8, 0.5]])
    true_labels = (rng.random(50_000) < 0.2).astype(int)
    votes = rng.random((len(true_labels), 4)) < fire_rates[true_labels]
    vote_masks, counts = np.unique(
        np.column_stack([votes, votes[:, 0]]) @ (1 << np.arange(5)), return_counts=True
    )
    label_model = fit_label_model(vote_masks, np.outer(counts, [0, 0, 1]), 5)

    assert label_model.prior[1] == pytest.approx(0.2, abs=0.03)
    assert label_model.accuracies[:4] == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.08
    )
    assert (
        label_model.parents[4] == 0
        and label_model.correlations[0, 4] > 0.95
        and abs(label_model.correlations[1, 2]) < 0.1
    )
    assert label_model.posterior(np.array([0b10001, 0b00110])) == pytest.approx(
        [0.07, 0.95], abs=0.1
    )


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        ("What “IDIOTS”—honestly", {"stupidity"}),
        ("You are such a fool, shut up", {"attack", "dismissal"}),
        ("I'll find you, sh*t", {"threat", "masked_swearing"}),
        ("Scunthorpe has dumbbells", set()),
        (None, set()),
    ],
)
def test_labeling_functions_match_whole_words_stems_and_patterns(text, fired):
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    (vote_mask,) = labeling_functions.vote(pa.array([text], pa.string()))
    assert {
        name
        for bit, name in enumerate(labeling_functions.names)
        if vote_mask >> bit & 1
    } == fired


def test_drops_unseen_toxic_text_and_keeps_clean_text(spark, model):
    toxic = [
        (seed, generate_toxic_text(seed, FOREIGN_WORDS if seed % 2 else KNOWN).upper())
        for seed in range(1000, 1040)
    ]
    toxic.append(
        (
            1100,
            f"{generate_text(1100, 300)} {generate_toxic_text(1100, FOREIGN_WORDS)} {generate_toxic_text(1101, FOREIGN_WORDS)}",
        )
    )
    clean = [(seed, generate_text(seed, 44)) for seed in range(2000, 2200)] + [
        (3000, f"{generate_text(1, 20_000)} trash"),
        *edge_case_rows(),
    ]
    actual = collect_records(drop_toxic(documents(spark, toxic + clean), model))
    assert sorted(str(record["doc_id"]) for record in actual) == sorted(
        str(doc_id) for doc_id, _ in clean
    )
    assert preserves_extra_columns(actual)


def test_classifier_learns_term_absent_from_lexicons_and_labeled_data(model):
    def covers_unlisted_term(terms):
        return any(UNLISTED.startswith(term.rstrip("*")) for term in terms)

    assert covers_unlisted_term(model.vocabulary) and not covers_unlisted_term(
        model.voters.terms
    )


def test_null_and_empty_texts_score_lowest(spark, model):
    scored_df = score_toxicity(documents(spark, edge_case_rows(), "toxicity"), model)
    scores = {
        record["text"]: record["toxicity"] for record in collect_records(scored_df)
    }
    assert 0 <= scores[None] == scores[""] == min(scores.values())


def test_model_trained_on_empty_corpus_keeps_clean_text(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA)
    )
    assert drop_toxic(documents(spark, [(1, "word")]), empty_model).count() == 1
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
