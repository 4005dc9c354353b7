"""Test the vectorised pre-tokenizer against the equivalent regular expression."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from sievemill.llm.pieces import SPLIT_PATTERN, PreTokenizer, kind_in_tokenizers

SPLITTER = PreTokenizer(kind_in_tokenizers)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("''  \n\t\xa0\u3000strevmld1٣é語.🙂", max_size=12), max_size=5))
def test_pre_tokenizer_matches_split_pattern(texts):
    pieces, offsets = SPLITTER.split(pa.array(["sliced off", *texts])[1:])
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]
