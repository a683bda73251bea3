"""Token ids of words, learnt once each, against encoding every text whole."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from workforce.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")

# Letters that normalisation takes apart, in Devanagari, Bengali, Gurmukhi and Hebrew, among plain words.
WORDS = ["the", "quick", "Fox.", "पड़ना", "ढ़", "ড়", "ਖ਼", "שׁלום", "בּ", "don't", "x1", "café", "café", "漢字", "İx", "a🎉b", "...", "ẞ"]


def whole(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_rare_letters_leave_their_neighbours_alone():
    texts = ["the quick brown fox", "पड़ना ढ़", None, "the quick brown fox שׁלום", ""]
    assert [x.tolist() for x in WordTokenizer(PATH).ids(pa.array(texts))] == whole(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(st.sampled_from(WORDS), st.text(max_size=6)), max_size=12).map(" ".join), min_size=1, max_size=8))
def test_any_text_has_the_ids_of_the_whole_text(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    assert [x.tolist() for x in WordTokenizer(PATH).ids(pa.array(texts, pa.string()))] == whole(texts)
