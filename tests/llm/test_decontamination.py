"""Tests for the suffix automaton and window filter used in benchmark decontamination."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tallygrove.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tallygrove.llm.window_filter import WindowFilter

WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(WORDS_STRATEGY, st.integers(1, 5)), max_size=5),
    WORDS_STRATEGY,
    WORDS_STRATEGY,
)
def test_automaton_matches_brute_force_search(items, prefix, suffix):
    items, text = [BenchmarkItem(str(n), *item) for n, item in enumerate(items)], [
        *prefix,
        b"?",
        *suffix,
    ]
    expected = {
        (start, start + width, item_id)
        for item_id, words, width in items
        for offset in range(len(words) - width + 1)
        for start in range(len(text))
        if text[start : start + width] == words[offset : offset + width]
    }
    matches = SuffixAutomaton.of(items).matches(text)
    assert {
        (start, end, item_id) for start, end, ids in matches for item_id in ids
    } == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(WORDS_STRATEGY, st.integers(1, 5)), max_size=5),
    WORDS_STRATEGY,
    st.integers(1, 300),
)
def test_window_filter_has_no_false_negatives_at_any_size(items, text, filter_bytes):
    items = [BenchmarkItem(None, *item) for item in items]
    window_filter = WindowFilter(np.zeros(filter_bytes, np.uint8))
    window_filter.add(items)
    assert window_filter.may_match(text) or not list(
        SuffixAutomaton.of(items).matches(text)
    )
