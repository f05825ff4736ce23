from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    distinct_texts,
    documents,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df, collect_sorted_rows
from tillhouse.llm.packing import assemble_sequences, best_fit, pack_pieces
from tillhouse.llm.queries import default_tokenizer_path
from tillhouse.llm.tokenizing import CachingEncoder, tokenize_pieces

EDGE_CASE_STRINGS = [*" \t\n\v\x1c\x85 ́.'sAİΣ1", "<|endoftext|>", "the", "\U0001f600"]


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    filename, by_word = request.param
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(filename).read_text("utf-8")
    )
    encoder = CachingEncoder(tokenizer_json, memory_bytes=2000)
    assert encoder.by_word is by_word
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_that_fits(lengths):
    bin_sizes = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)[:2]):
        assert (
            offset
            == bin_sizes[bin_id]
            == max(
                (size for size in bin_sizes.values() if size + length <= 20), default=0
            )
        )
        bin_sizes[bin_id] += length


def validate_and_count_sequences(pieces, capacity):
    """Assert that no sequence has gaps or overlaps or exceeds ``capacity``, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def create_pieces_df(spark, lengths):
    rows = [
        (i // 2, i % 2, length, "extra", "extra") for i, length in enumerate(lengths)
    ]
    return create_df(
        spark, "doc_id bigint, piece int, length int, offset string, bin string", *rows
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 40)
    ] + edge_case_rows()
    rows += [(100 + count, "a " * count) for count in (63, 64, 127)]
    packed_df = pack_pieces(
        tokenize_pieces(
            documents(spark, rows, "ids", "length"), default_tokenizer_path(), 64
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_records(assemble_sequences(packed_df))
    }
    pieces = collect_records(packed_df.orderBy("piece"))
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert (
            piece["start"] == len(tokens_by_doc[piece["doc_id"]]) == 64 * piece["piece"]
        )
        tokens_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = distinct_texts(rows)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert (
        validate_and_count_sequences(pieces, 64)
        == len(sequences)
        <= sum(map(len, tokens_by_doc.values())) / 64 + 3
    )


def test_merging_underfull_bins_reclaims_capacity_in_small_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(2000)]
    packed_df = pack_pieces(create_pieces_df(spark, lengths), 100, group_size=25)
    assert packed_df.filter("bin = 'extra'").count() == len(lengths)
    # Without merging, each of the 81 groups would leave about half a sequence unused.
    assert (
        validate_and_count_sequences(collect_records(packed_df), 100)
        < sum(lengths) / 100 + 30
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(create_pieces_df(spark, lengths).repartition(5), 100, group_size=25)
    )


def test_packs_large_pieces_separately_and_rejects_oversized_pieces(spark):
    assert (
        validate_and_count_sequences(
            collect_records(
                pack_pieces(create_pieces_df(spark, [51] * 100), 100, group_size=10)
            ),
            100,
        )
        == 100
    )
    with pytest.raises(ValueError, match="101 tokens"):
        best_fit([101], 100)


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_pieces(documents(spark, []), default_tokenizer_path())
        ).collect()
        == []
    )
