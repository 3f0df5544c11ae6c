"""The per-chunk lexer tables compose to the character-level walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from parcela.functions import feed_lexer as lx

MAX_DEPTH = 4


def walk(text: str, state: int) -> int:
    """Character-level reference walk from ``state``; -1 beyond MAX_DEPTH."""
    depth, mode = lx.decode(state)
    for ch in text:
        if depth == 0:
            if ch == "{":
                depth, mode = 1, lx.CODE
        elif mode == lx.ESCAPE:
            mode = lx.STRING
        elif mode == lx.STRING:
            if ch == "\\":
                mode = lx.ESCAPE
            elif ch == '"':
                mode = lx.CODE
        elif ch == '"':
            mode = lx.STRING
        elif ch == "{":
            depth += 1
            if depth > MAX_DEPTH:
                return -1
        elif ch == "}":
            depth -= 1
            mode = lx.OUT if depth == 0 else lx.CODE
    return lx.encode(depth, mode)


texts = st.text(alphabet='{}"\\ ab:,\n', max_size=60)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_table_matches_walk(text):
    table = lx.transition_table(text, MAX_DEPTH)
    for state in range(lx.n_states(MAX_DEPTH)):
        assert table[state] == walk(text, state), (text, state)


@settings(max_examples=200, deadline=None)
@given(texts, texts)
def test_tables_compose(a, b):
    ta, tb, tab = (lx.transition_table(t, MAX_DEPTH) for t in (a, b, a + b))
    for state in range(lx.n_states(MAX_DEPTH)):
        mid = ta[state]
        assert tab[state] == (-1 if mid < 0 else tb[mid])


@settings(max_examples=300, deadline=None)
@given(texts, st.integers(min_value=0, max_value=3 * MAX_DEPTH))
def test_pieces_cover_the_chunk(text, state):
    pieces = lx.cut_pieces(text, state)
    assert "".join(p["text"] for p in pieces) == text
    assert pieces[0]["off"] == 0 and not pieces[0]["new"]
    for p in pieces[1:]:
        assert p["new"]


def test_escaped_quote_and_braces_inside_strings():
    # Made-up event text with braces and an escaped quote inside a string.
    text = '{"nota": "a {b} \\"c\\" }"}{"x": 1}'
    pieces = lx.cut_pieces(text, lx.OUT)
    objects = [p["text"] for p in pieces if p["kind"] == "object" and p["closed"]]
    assert objects == ['{"nota": "a {b} \\"c\\" }"}', '{"x": 1}']


def test_backslash_at_chunk_end_escapes_next_chunk():
    first = lx.transition_table('{"a": "x\\', MAX_DEPTH)[lx.OUT]
    assert lx.decode(first) == (1, lx.ESCAPE)
    # The quote opening the next chunk is escaped, so the string goes on.
    second = lx.transition_table('"b', MAX_DEPTH)[first]
    assert lx.decode(second) == (1, lx.STRING)
    assert lx.transition_table('"b"}', MAX_DEPTH)[first] == lx.OUT
