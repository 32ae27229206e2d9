import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cityshade.llm.words import Fingerprints, Words
from tests.llm.corpus import split_words

TEXT_STRATEGY = (
    st.none()
    | st.text("ab\x00é \t\n\x0b\x0c\r\xa0\x1c", max_size=30)
    | st.text("ab", max_size=40)
)


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_tokenisation_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spelled(0, len(expected)) == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_fingerprints_depend_on_order_and_length_but_not_offset():
    hashes = Words.of(pa.array(["a b c a b c b a"])).hashes()
    first, repeated, swapped, longer = Fingerprints(hashes).of(
        np.array([0, 3, 6, 0]), np.array([2, 5, 8, 3])
    )
    assert first == repeated and len({first, swapped, longer}) == 3
