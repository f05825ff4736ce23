"""MinHash fingerprints for estimating compression-based text similarity.

Each text is parsed into LZ78 phrases, where each phrase is the shortest one not yet seen. The Jaccard distance between
phrase sets behaves like a compression distance (Raff and Nicholas, "An Alternative to NCD for Large Sequences,
Lempel-Ziv Jaccard Distance", 2017). To estimate it, phrase hashes are partitioned into bins, and the fingerprint stores
each bin's minimum reduced to two bytes (Li, Owen and Zhang, "One Permutation Hashing", 2012).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import TextBuffer, span_hashes
from tillhouse.llm.corpus import map_texts

_EMPTY_BIN = b"\0\0"


def fingerprint(text: Column | str, bins: int = 128) -> Column:
    """Return the MinHash signature of a text's LZ78 phrases as ``2 * bins`` bytes.

    The signature depends only on the text, so identical texts have identical fingerprints. Null or empty text gives
    all zeros. Texts are never truncated. The result is a column expression, so rows and other columns are unaffected.
    """
    return map_texts(partial(_compute_minhash_signatures, bins=bins), "binary", text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints. Two empty texts score 1.

    The standard error is at most ``0.5 / sqrt(bins)``. Returns null if either fingerprint is null.
    """

    def count_bins(predicate) -> Column:
        positions = F.sequence(F.lit(1), F.length(left), F.lit(2))
        return F.array_size(
            F.filter(
                positions,
                lambda pos: predicate(
                    F.substring(left, pos, 2), F.substring(right, pos, 2)
                ),
            )
        )

    num_mismatched = count_bins(lambda left_bin, right_bin: left_bin != right_bin)
    num_nonempty = count_bins(
        lambda left_bin, right_bin: (left_bin != F.lit(_EMPTY_BIN))
        | (right_bin != F.lit(_EMPTY_BIN))
    )
    return F.when(
        right.isNotNull(), 1 - num_mismatched / F.greatest(num_nonempty, F.lit(1))
    )


def find_phrase_boundaries(text: bytes) -> list[int]:
    """Return 0 followed by the end offset of each LZ78 phrase. A trailing repeat of a known phrase is ignored."""
    boundaries = [0]
    node = trie_root = {}
    for end, byte in enumerate(text, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = trie_root
            boundaries.append(end)
    return boundaries


def _compute_minhash_signatures(batch: pa.Array, bins: int) -> pa.Array:
    texts = TextBuffer.of(batch)
    boundaries = [
        start + np.array(find_phrase_boundaries(texts.data[start : end - 1].tobytes()))
        for start, end in zip(texts.offsets, texts.offsets[1:])
    ]
    starts = np.concatenate([offsets[:-1] for offsets in boundaries])
    ends = np.concatenate([offsets[1:] for offsets in boundaries])
    hashes = span_hashes(texts.data, starts, ends).view(np.int64)

    empty_sentinel = 1 << 32
    min_hashes = np.full(len(batch) * bins, empty_sentinel)
    np.minimum.at(
        min_hashes,
        texts.owners(starts) * bins + (hashes >> 32) % bins,
        hashes & 0xFFFFFFFF,
    )
    signatures = np.where(
        min_hashes == empty_sentinel, 0, min_hashes % 0xFFFF + 1
    ).astype(">u2")
    return pa.array(
        [row.tobytes() for row in signatures.reshape(-1, bins)], pa.binary()
    )
