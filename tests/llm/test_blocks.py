"""Test corpus-wide document frequencies against an in-memory reference count."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from kerbside.llm import tally
from kerbside.llm.blocks import TextBlocks
from kerbside.llm.words import TokenisedTexts
from tests.llm.support import generate_text, table, split_words
from tests.support import collect_rows


@pytest.mark.parametrize(
    "fan_out", [100, 6, 3], ids=["one level", "two levels", "three levels"]
)
def test_each_block_receives_global_document_frequencies(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    rng = Random(0)
    texts = [f"the {generate_text(rng, rng.randrange(20))}" for _ in range(200)] + [
        None,
        "",
    ]
    expected = Counter(word for text in set(texts) for word in set(split_words(text)))

    def extract_word_sets(texts):
        return (tokenised := TokenisedTexts(texts)).sets(tokenised.hashes)

    def build_frequency_table(block, get_frequencies):
        tokenised = TokenisedTexts(block["text"])
        words = tokenised.vocabulary.take(tokenised.codes).cast(pa.string())
        return pa.table(
            {"word": words, "texts": get_frequencies(tokenised.hashes).astype(int)}
        )

    blocks = TextBlocks(
        table(spark, list(enumerate(texts + texts[:50]))), block_bytes=2000
    )
    result_df = blocks.with_frequencies(
        extract_word_sets, build_frequency_table, "word string, texts long"
    )

    assert set(collect_rows(result_df)) == set(expected.items())
