"""Small per-chunk helpers for cutting the order feed into JSON objects.

A connection's text is JSON objects back to back, with stray text and white
space between them.  Only four characters matter for finding object
boundaries: ``{``, ``}``, ``"`` and ``\\``.  The lexer state is

* ``OUT`` (between objects, depth 0), or
* ``(depth, mode)`` inside an object, mode being code, string, or string
  right after a backslash.

States are numbered ``0`` for OUT and ``3*(depth-1) + mode`` for depth 1 to
``max_depth``, so a chunk's effect on the lexer is a table ``start state ->
end state`` with ``3*max_depth + 1`` entries (``-1`` when nesting exceeds
``max_depth``).  Tables of consecutive chunks compose, which lets Spark find
every chunk's start state with a parallel prefix scan instead of reading a
connection in one task.  Given its start state, each chunk is then cut into
pieces of objects and of the text between them.
"""

from __future__ import annotations

import re

CODE, STRING, ESCAPE = 1, 2, 3
OUT = 0
OVERFLOW = -1
# Kind of the one piece of a chunk whose start state is not known.
TOO_DEEP = "too_deep"
# Blank characters allowed between objects (JSON white space).
WHITESPACE = " \t\n\r"

# What follows inside an object up to its next brace: whole strings and other characters.
_CODE = re.compile(r'(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+', re.DOTALL)
# The rest of a string, with its closing quote.
_STRING_REST = re.compile(r'(?:[^"\\]++|\\.)*+"', re.DOTALL)
_BIG = 1 << 40


def n_states(max_depth: int) -> int:
    return 3 * max_depth + 1


def encode(depth: int, mode: int) -> int:
    return OUT if depth == 0 else 3 * (depth - 1) + mode


def decode(state: int) -> tuple[int, int]:
    if state == OUT:
        return 0, OUT
    return (state - 1) // 3 + 1, (state - 1) % 3 + 1


def _open_string(text: str, start: int) -> int:
    """Mode at the end of a text whose string, open since ``start``, does not close."""
    inside = text[start:]
    return ESCAPE if (len(inside) - len(inside.rstrip("\\"))) % 2 else STRING


def _next_brace(text: str, pos: int, mode: int) -> tuple[int, int]:
    """Next brace outside strings from ``pos`` inside an object, or the text's end, and the mode there."""
    end = len(text)
    if mode != CODE:
        if mode == ESCAPE:
            if pos == end:
                return end, ESCAPE
            pos += 1
        rest = _STRING_REST.match(text, pos)
        if rest is None:
            return end, _open_string(text, pos)
        pos = rest.end()
    pos = _CODE.match(text, pos).end()
    if pos < end and text[pos] == '"':
        return end, _open_string(text, pos + 1)
    return pos, CODE


def _lex(text: str, pos: int, depth: int, mode: int) -> tuple[int, int, int, list[tuple[int, int]]]:
    """Advance from ``pos`` in (depth, mode) to the end of the text.

    Returns (depth, mode, max_depth, lows) where ``lows`` lists, for each new
    minimum depth reached by a closing brace, (position after it, max depth
    so far).
    """
    end = len(text)
    max_depth = low = depth
    lows = []
    while True:
        if depth == 0:
            pos = text.find("{", pos)
            if pos < 0:
                return 0, OUT, max_depth, lows
            mode = CODE
        else:
            pos, mode = _next_brace(text, pos, mode)
            if pos == end:
                return depth, mode, max_depth, lows
        if text[pos] == "{":
            depth += 1
            max_depth = max(max_depth, depth)
        else:
            depth -= 1
            if depth < low:
                low = depth
                lows.append((pos + 1, max_depth))
        pos += 1


def transition_table(text: str, max_depth: int) -> list[int]:
    """End state for every start state after lexing ``text``.

    Runs from depth d differ from a run at "infinite" depth only after the
    d-th new low, where the object closes and lexing restarts between
    objects; so each mode needs one relative run plus one restart per low.
    """
    text = text or ""
    table = [OVERFLOW] * n_states(max_depth)
    restart_cache: dict[int, int] = {}

    def from_out(pos: int) -> int:
        if pos not in restart_cache:
            d, m, mx, _ = _lex(text, pos, 0, OUT)
            restart_cache[pos] = OVERFLOW if mx > max_depth else encode(d, m)
        return restart_cache[pos]

    table[OUT] = from_out(0)
    for mode in (CODE, STRING, ESCAPE):
        # An escaped character matters only if it would end the string or escape another.
        if mode != ESCAPE or text[:1] in ("", '"', "\\"):
            d_end, m_end, mx, lows = _lex(text, 0, _BIG, mode)
        for d in range(1, max_depth + 1):
            if d <= len(lows):
                pos, mx_before = lows[d - 1]
                if d + (mx_before - _BIG) > max_depth:
                    continue
                table[encode(d, mode)] = from_out(pos)
            elif d + (mx - _BIG) <= max_depth:
                table[encode(d, mode)] = encode(d + (d_end - _BIG), m_end)
    return table


def end_state(text: str, start_state: int) -> int:
    """State after lexing ``text`` from ``start_state``, whatever the depth."""
    text = text or ""
    depth, mode = decode(start_state)
    depth, mode, _, _ = _lex(text, 0, depth, mode)
    return encode(depth, mode)


def cut_pieces(text: str, start_state: int) -> list[dict]:
    """Cut a chunk, lexed from ``start_state``, into object and gap pieces.

    Each piece: ``off`` (start offset in the chunk), ``kind`` ('object' or
    'gap'), ``new`` (a segment starts here; otherwise the piece continues
    the segment open at the chunk's start), ``text``, ``closed`` (the object
    closes, or the gap ends at an opening brace, inside this piece) and
    ``content`` (a gap piece holds something other than white space).
    """
    if start_state < 0:
        return [{"off": 0, "kind": TOO_DEEP, "new": True, "text": "", "closed": False, "content": False}]
    text = text or ""
    depth, mode = decode(start_state)
    pieces = []
    kind = "gap" if depth == 0 else "object"
    start, new = 0, False

    def emit(end: int, closed: bool):
        piece = text[start:end]
        content = kind == "gap" and piece.strip(WHITESPACE) != ""
        pieces.append({"off": start, "kind": kind, "new": new, "text": piece, "closed": closed, "content": content})

    pos = 0
    while True:
        if depth == 0:
            pos = text.find("{", pos)
            if pos < 0:
                break
            emit(pos, True)
            kind, start, new = "object", pos, True
            depth, mode = 1, CODE
        else:
            pos, mode = _next_brace(text, pos, mode)
            if pos == len(text):
                break
            depth += 1 if text[pos] == "{" else -1
            if depth == 0:
                emit(pos + 1, True)
                kind, start, new = "gap", pos + 1, True
        pos += 1
    emit(len(text), False)
    return pieces
