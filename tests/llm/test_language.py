from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df
from tillhouse.llm.language import identify_languages, fit_language_profiles

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tü"],
    "bb": ["sch", "ei", "ng", "lo"],
    "cc": ["да", "нет", "\U00020000"],
}
TRAINING_ROWS = [
    (lang, generate_text(seed, 80, syllables=syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]
PROFILE_SIZE = 30


def build_ngram_profile(text):
    counts = Counter()
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        counts.update(
            f" {word} "[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(word) + 3 - size)
        )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:PROFILE_SIZE]


def brute_force_language(text):
    doc_profile = build_ngram_profile(text or "")
    distances = []
    for lang in SYLLABLES:
        lang_profile = build_ngram_profile(
            " ".join(sample for label, sample in TRAINING_ROWS if label == lang)
        )
        rank_diffs = [
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else PROFILE_SIZE
            )
            for rank, ngram in enumerate(doc_profile)
        ]
        distances.append((sum(rank_diffs), lang))
    return (
        (min(distances)[1], 1 - min(distances)[0] / (PROFILE_SIZE * len(doc_profile)))
        if doc_profile
        else ("und", 0)
    )


def train_profiles(spark, rows):
    return fit_language_profiles(
        create_df(spark, "lang string, text string", *rows).repartition(2), PROFILE_SIZE
    )


def test_languages_and_scores_match_brute_force_out_of_place_distance(spark):
    profiles = train_profiles(
        spark, [*TRAINING_ROWS, (None, "unlabelled"), ("dd", None), ("ee", "12 !")]
    )
    rows = [
        (doc_id, generate_text(99, 12, syllables=syllables).upper())
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    rows += [(3, "1, 2 + ́ ² \U0001f600"), (4, "q"), *edge_case_rows()]
    records = collect_records(
        identify_languages(documents(spark, rows, "lang", "lang_pred"), profiles)
    )
    assert len(records) == len(rows) and preserves_extra_columns(records)
    for row in records:
        assert (row["lang_pred"], row["lang_score"]) == pytest.approx(
            brute_force_language(row["text"])
        )
    predicted = {row["doc_id"]: row["lang_pred"] for row in records}
    assert [predicted[doc_id] for doc_id in range(5)] == ["aa", "bb", "cc", "und", "aa"]


def test_language_is_undetermined_without_training_data(spark):
    profiles = train_profiles(spark, [])
    assert (
        identify_languages(documents(spark, [(1, "word")]), profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), profiles).collect() == []
