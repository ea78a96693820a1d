"""Byte-pair encoding (BPE) tokenization with a published vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pre-tokenization pattern that the byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that matches long whitespace runs in chunks: a million single steps overflow the regex engine.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{512}(?=\s\s))*+\s+(?!\S)"
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file. It is serialized with the job, so executors need no copy of the file."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise RuntimeError(
                    f"give a rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_RANK_FILE}"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        return cls(Path(path).read_bytes())

    def encoding(self, *special_tokens: str) -> tiktoken.Encoding:
        """Build the encoder, assigning special tokens the ids after the highest vocabulary id."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        special_ids = {
            token: token_id
            for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_CHUNKED_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

    def count(self, text: Column) -> Column:
        """Return the token count of each text, or 0 for null."""

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            for texts in batches:
                yield pa.array(
                    [len(encode(value.as_py() or "")) for value in texts], pa.int64()
                )

        return count_tokens(F.make_valid_utf8(text))

    def encode(self, text: Column) -> Column:
        """Return the token ids of each text, or an empty array for null."""

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            for texts in batches:
                encoded = [
                    np.array(encode(value.as_py() or ""), np.int32) for value in texts
                ]
                yield pa.array(encoded, pa.list_(pa.int32()))

        return token_ids(F.make_valid_utf8(text))
