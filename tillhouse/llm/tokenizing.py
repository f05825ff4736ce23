"""Turning documents into pieces of token ids that each fit one training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import TextBuffer, to_binary_array, concat_ranges, text_slices
from tillhouse.llm.corpus import WHITE_SPACE, deduplicate_by_doc_id

_SLICE_BYTES = 1 << 22
_ENCODE_CHUNK_BYTES = 1 << 16
_MAX_CACHE_BYTES = 48 << 20

# Made-up text with all that a tokenizer might read across a space: contractions, digits, marks and accents.
_PROBE_TEXT = "It's  A\ttest ,\r\n'll 12 3 .\v. e ́x\fΟΣ Α!\n\n<|endoftext|> x"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``capacity`` into full pieces.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library; executors don't need to reach it. Returns a row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, and ``ids`` as
    unsigned little-endian 32-bit numbers. A null or empty text is one piece of ``end_id`` alone. Of rows that share a
    ``doc_id`` the greatest text is taken, and rows without one are left out. Other columns are ignored, and no
    documents give no pieces.
    """
    # A worker keeps a broadcast value from task to task, and with it the encoder and the words that it knows.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            # Every core has a task of its own, so the tokenizer's threads would only get in each other's way.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            shared.value["encoder"] = CachingEncoder(shared.value["definition"])
        for batch in batches:
            for part in text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = shared.value["encoder"].encode(batch["text"][part])
                ended = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][part].to_numpy(),
                    ended,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-lengths // capacity)
    piece = concat_ranges(np.zeros_like(counts), counts)
    length = np.minimum(lengths.repeat(counts) - piece * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.repeat(counts),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": length,
            "ids": to_binary_array(ids.astype("<u4"), length),
        }
    )


class CachingEncoder:
    """Gives the ids that a tokenizer gives, several times faster if it is one that never looks across white space.

    Such a tokenizer is asked only once about each distinct word, as long as there is room to remember the answer.
    """

    def __init__(self, definition: str, memory_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._memory_bytes = memory_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = self._ask(self._words)
        whole, apart = (
            self._ask(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.by_word = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        ) and whole.equals(apart)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, without special tokens, and the offsets at which each text's ids begin."""
        if not self.by_word:
            lists = self._ask(texts.fill_null(""))
            return lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
        words = TextBuffer.of(texts).words(WHITE_SPACE)
        distinct = words.spellings().dictionary_encode()
        lists = self._recall(distinct.dictionary).take(distinct.indices)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words."""
        asked_as = pc.index_in(self._words, words)
        known = asked_as.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        new_words = words.take(new)
        new_ids = self._ask(new_words)
        answers = pa.concat_arrays([self._ids.filter(asked_as.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < self._memory_bytes:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([known, new])] = np.arange(len(words))
        return answers.take(order)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        portions = (
            texts[part].cast(pa.string()).to_pylist()
            for part in text_slices(texts, _ENCODE_CHUNK_BYTES)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(portion, add_special_tokens=False)
            for portion in portions
        )
        return pa.array(
            [each.ids for portion in encoded for each in portion], pa.list_(pa.uint32())
        )
