"""Word tokenization that splits texts on ASCII whitespace."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelbridge.llm.arrays import as_bytes, slice_texts


class Words(NamedTuple):
    """The 64-bit hash and length in code points of each word in a text, in order."""

    hashes: np.ndarray
    lengths: np.ndarray


def tokenize_words(texts: pa.Array) -> Iterator[Words]:
    """Split non-null texts into words, hashing each distinct word only once per batch."""
    for batch in slice_texts(texts):
        tokens = pc.ascii_split_whitespace(texts[batch])
        encoded = tokens.flatten().dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
        )
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        indices = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
        offsets = np.append(0, is_word.cumsum())[tokens.offsets.to_numpy()]
        indices = indices[is_word]
        hashes = hashes[indices]
        lengths = lengths[indices]
        for start, end in pairwise(offsets.tolist()):
            yield Words(hashes[start:end], lengths[start:end])
