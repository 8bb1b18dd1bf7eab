import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.texts import plain_words, spaced_words

TEXTS_STRATEGY = st.lists(
    st.text("aZ9é日🎮!\x00\x08\x0e\x1f\xa0 \t\n\v\f\r", max_size=12), max_size=6
)


def split_with(splitter, texts):
    words = splitter(pa.array(["sliced off", *texts])[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    return [decoded[start:end] for start, end in pairwise(words.offsets)]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_spaced_words_splits_on_ascii_whitespace(texts):
    assert split_with(spaced_words, texts) == [
        text.encode().lower().split() for text in texts
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_plain_words_extracts_alphanumeric_tokens(texts):
    expected = [
        [word.encode() for word in re.findall(r"\w+", text.lower())] for text in texts
    ]
    assert split_with(plain_words, texts) == expected
