"""Score document quality using attention-based multiple-instance learning.

Each document is a bag of passages of up to 64 words, and labels exist only at the document level. The model learns
which passages indicate quality, so it detects low-quality content under a well-written heading, regardless of length.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    TextBuffer,
    is_repeated,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    span_hashes,
)
from tillhouse.llm.attention import BagClassifier, fit_bag_classifier
from tillhouse.llm.corpus import WHITE_SPACE, bounded_sample, map_texts
from tillhouse.sources.scratch import scratch_scope

_PASSAGE_WORDS = 64
_WORD_LENGTH_BINS = 12
_WORD_BUCKETS = 32

# Byte classes for frequency features: the listed groups, each punctuation mark, non-ASCII bytes, and a catch-all.
_BYTE_CLASSES = [
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    *(char.encode() for char in string.punctuation),
    bytes(range(128, 256)),
    bytes(range(256)),
]
_BYTE_CLASS_LOOKUP = bytes(
    next(class_id for class_id, group in enumerate(_BYTE_CLASSES) if byte in group)
    for byte in range(256)
)
_NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 24 << 20,
    steps: int = 1000,
) -> BagClassifier:
    """Train a quality classifier on ``labels``, with columns ``doc_id`` and ``label`` (1 for good, 0 for bad).

    The model is fitted on a deterministic sample of at most ``max_documents`` whole documents and ``max_bytes`` of
    text. Null labels are ignored, and the maximum is used if a document has several. With no labels, all scores are 0.5.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts)
        return pa.ListArray.from_arrays(
            (lengths_to_offsets(bag_sizes) * _NUM_FEATURES).astype(np.int32),
            features.ravel(),
        )

    with scratch_scope(docs.sparkSession):
        sample = bounded_sample(docs, max_documents, max_bytes, labels)
        bags = sample.select(
            "doc_id", "label", map_texts(encode_batch, "array<float>").alias("passages")
        ).toArrow()
    bags = bags.sort_by("doc_id")
    passages = bags["passages"].combine_chunks()
    instances = passages.flatten().to_numpy()
    bag_sizes = passages.value_lengths().to_numpy() // _NUM_FEATURES
    return fit_bag_classifier(
        instances.reshape(-1, _NUM_FEATURES), bag_sizes, bags["label"].to_numpy(), steps
    )


def score_quality(docs: DataFrame, model: BagClassifier) -> DataFrame:
    """Add or replace the ``quality`` score (0 to 1) and per-passage ``attention`` weights of every row.

    Both depend only on the full ``text``. A null or empty text is treated as a bag of one empty passage.
    Duplicate rows and null ids are preserved, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts)
        result = model.apply(features, bag_sizes)
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes).astype(np.int32), result.attention
        )
        return pa.StructArray.from_arrays(
            [result.scores, attention], ["quality", "attention"]
        )

    scored = map_texts(score_batch, "quality double, attention array<double>")
    return docs.withColumns(
        {"quality": scored["quality"], "attention": scored["attention"]}
    )


def extract_passage_features(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages, returning one feature row per passage and each text's passage count.

    The features are the relative frequencies of byte classes, word lengths, hashed words and three types of
    repetition, plus the sizes of the passage and its text.
    """
    texts = TextBuffer.of(batch)
    words = texts.words(WHITE_SPACE)
    bag_sizes = np.maximum(-(-words.per_text // _PASSAGE_WORDS), 1)
    text_indices = np.arange(len(batch)).repeat(bag_sizes)
    passage_indices = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
    first_words = (
        words.offsets[text_indices]
        + passage_indices * words.per_text[text_indices] // bag_sizes[text_indices]
    )
    first_bytes = texts.offsets[text_indices]
    first_bytes[passage_indices > 0] = words.starts[first_words[passage_indices > 0]]
    word_counts = np.diff(first_words, append=len(words.starts))

    hashes = words.hashes()
    word_indices = np.arange(len(words.starts))
    trigram_hashes = span_hashes(
        hashes,
        word_indices,
        np.minimum(word_indices + 3, words.offsets[words.owners + 1]),
    )
    passage_word_hashes = hashes + mix64(
        np.arange(len(text_indices), dtype=np.uint64)
    ).repeat(word_counts)
    repetition_masks = [
        np.diff(passage_word_hashes, prepend=np.uint64(0)) == 0,
        is_repeated(passage_word_hashes),
        is_repeated(trigram_hashes + mix64(words.owners.view(np.uint64))),
    ]
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    features = [
        _sqrt_frequencies(
            byte_classes,
            len(_BYTE_CLASSES),
            np.diff(first_bytes, append=len(byte_classes)),
        ),
        _sqrt_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
            word_counts,
        ),
        _sqrt_frequencies(
            hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS, word_counts
        ),
        *(_sqrt_frequencies(mask, 2, word_counts)[:, 1] for mask in repetition_masks),
        np.log1p(word_counts),
        np.log(bag_sizes[text_indices]),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


def _sqrt_frequencies(
    class_ids: np.ndarray, num_classes: int, lengths: np.ndarray
) -> np.ndarray:
    """Return each consecutive segment's relative class frequencies, square-rooted to give rare classes more weight."""
    flat_indices = (np.arange(len(lengths)) * num_classes).repeat(lengths) + class_ids
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])
