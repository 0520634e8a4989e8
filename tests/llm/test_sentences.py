"""Tests that compare batch sentence segmentation with a regex applied to each text."""

import re
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrove.llm.sentences import segment_texts

SENTENCE_PATTERN = re.compile(
    r"""(?s)(?=.).*?(?:[.!?…]["'”’»)\]]{0,3}\s+|[。！？\n]\s*|\Z)"""
)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.text('aé😀\x00.!…。？”)" \n\t\xa0　', max_size=25), min_size=1, max_size=4
    )
)
def test_batch_segmentation_matches_per_text_regex(texts):
    layout = segment_texts(texts)
    words = [layout.plain[a : b - 1].decode() for a, b in pairwise(layout.plain_words)]
    text_indices = layout.text_at(layout.words[:-1])
    assert [(text_indices[a], words[a:b]) for a, b in pairwise(layout.sentences)] == [
        (text_idx, sentence.split())
        for text_idx, text in enumerate(texts)
        for sentence in SENTENCE_PATTERN.findall(text.lstrip())
    ]
    for word, offset, text_idx in zip(
        words, layout.words[:-1], text_indices, strict=True
    ):
        assert texts[text_idx].startswith(word, offset - layout.texts[text_idx])


def test_sentence_terminator_allows_at_most_three_closing_brackets():
    assert segment_texts(["a.))) b.)))) c"]).sentences.tolist() == [0, 1, 3]
