"""Compare vectorised word splitting and hashing with a word-by-word reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.words import TokenisedTexts
from tests.llm.support import split_words

# Chosen to produce words that differ only by a null byte, or only after their 8th or 16th byte.
TEXT_FRAGMENTS = [*" \t\n\v\f\r", *"ab\0\x08\x0e\x1f\xa0é🚍", "1234567", "12345678"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


def has_same_grouping(values, hashes) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenised = TokenisedTexts(pa.array(texts, pa.string()))
    assert tokenised.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenised.vocabulary.take(tokenised.codes).to_pylist() == split_words(
        " ".join(texts)
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, width):
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[n : n + width]) for words in word_lists for n in range(len(words))
    ]
    assert has_same_grouping(
        ngrams, TokenisedTexts(pa.array(texts, pa.string())).ngrams(width)
    )
