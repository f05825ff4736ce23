from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df
from tillhouse.llm.attention import fit_bag_classifier, forward, gradients
from tillhouse.llm.quality import score_quality, train_quality_model

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_page(seed, junk_index=None, n_passages=6):
    """Generate a page of 64-word passages, with synthetic low-quality text at ``junk_index`` if given."""
    passages = [generate_text(seed * 1000 + i, 64) for i in range(n_passages)]
    if junk_index is not None:
        passages[junk_index] = passages[junk_index].upper().replace(" ", "$$$ ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            generate_page(doc_id, doc_id % 5 if doc_id % 2 else None, 5 + doc_id % 7),
        )
        for doc_id in range(120)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        *[(doc_id, 1 - doc_id % 2) for doc_id in range(120)],
        (9001, None),
        (None, 0),
    )
    return train_quality_model(documents(spark, rows + edge_case_rows()), labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    instances = rng.normal(size=(7, 5))
    weights = fit_bag_classifier(instances, bag_sizes, labels, steps=3).weights

    def loss(name, delta):
        scores = forward(
            weights | {name: weights[name] + delta}, instances, bag_sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients(weights, instances, bag_sizes, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_locates_low_quality_passage_from_document_level_labels(spark, model):
    rows = [
        (junk_index, generate_page(500 + junk_index, junk_index))
        for junk_index in range(6)
    ]
    rows += [(-seed, generate_page(600 + seed)) for seed in range(1, 7)]
    for row in collect_records(
        score_quality(
            documents(spark, [*rows, (39, generate_page(700, 39, 40))]), model
        )
    ):
        if row["doc_id"] < 0:
            assert row["quality"] > 0.9
        else:
            assert row["quality"] < 0.3 and np.argmax(row["attention"]) == row["doc_id"]


def test_scores_every_row_based_only_on_text(spark, model):
    rows = edge_case_rows() + [
        (doc_id, text) for doc_id, (_, text) in enumerate(reversed(edge_case_rows()))
    ]
    records = collect_records(score_quality(documents(spark, rows, "quality"), model))
    scores = {}
    assert len(records) == len(rows) and preserves_extra_columns(records)
    for row in records:
        assert 0 <= row["quality"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        assert row["quality"] == pytest.approx(
            scores.setdefault(row["text"] or "", row["quality"])
        )


def test_model_without_labels_returns_neutral_score(spark):
    untrained_model = train_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "word")]), untrained_model).first().quality
        == 0.5
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
