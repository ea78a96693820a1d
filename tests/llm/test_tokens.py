"""Test the tokenizer against a reference encoding built from the published split pattern."""

from itertools import product

import tiktoken

from reelbridge.llm.tokens import SPLIT_PATTERN, Vocabulary


def test_whitespace_tokenization_matches_published_pattern():
    encoding = Vocabulary.load().encoding()
    ranks = {
        token: encoding.encode_single_token(token)
        for token in encoding.token_byte_values()
    }
    reference = tiktoken.Encoding(
        "published", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    lengths = [1, 2, 3, *range(510, 517), *range(1023, 1029), 20_000]
    for whitespace, length, suffix in product(
        [" ", "\n", "\u3000", " \n\t"], lengths, ["", "the", " the", "'s"]
    ):
        text = f"a{(whitespace * length)[:length]}{suffix}"
        assert encoding.encode_ordinary(text) == reference.encode_ordinary(text)


def test_long_whitespace_runs_round_trip():
    encoding = Vocabulary.load().encoding()
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_200_000
    assert encoding.decode(encoding.encode_ordinary(text)) == text
