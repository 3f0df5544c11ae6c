"""Brute-force reference for the feed splitter, used only by the tests.

Joins each connection's distinct chunks in seq order into one string and
walks it character by character: the simplest possible statement of the
rules, against which the distributed splitter is compared.
"""

from __future__ import annotations

from collections import defaultdict

WS = " \t\n\r"


def connection_texts(rows):
    """rows: iterable of (connection_id, seq, received_at, chunk)."""
    by_conn = defaultdict(dict)
    for conn, seq, received_at, chunk in rows:
        by_conn[conn].setdefault(seq, (received_at, chunk or ""))
    out = {}
    for conn, chunks in by_conn.items():
        text, owner = [], []
        for seq in sorted(chunks):
            received_at, chunk = chunks[seq]
            text.append(chunk)
            owner.extend([received_at] * len(chunk))
        out[conn] = ("".join(text), owner)
    return out


def split_connection(text: str, owner: list):
    """Return (objects, stray, unterminated) for one connection's text.

    objects: list of (position, object_text, received_at_of_closing_brace)
    stray: list of (fragment, received_at_of_last_non_blank_char)
    unterminated: list of (fragment, received_at_of_last_char)
    """
    objects, stray, unterminated = [], [], []
    depth, in_str, esc = 0, False, False
    start = None
    gap_start = 0
    for i, ch in enumerate(text):
        if depth == 0:
            if ch == "{":
                gap = text[gap_start:i]
                if gap.strip(WS):
                    last = gap_start + len(gap.rstrip(WS)) - 1
                    stray.append((gap.strip(WS), owner[last]))
                depth, start = 1, i
            continue
        if in_str:
            if esc:
                esc = False
            elif ch == "\\":
                esc = True
            elif ch == '"':
                in_str = False
            continue
        if ch == '"':
            in_str = True
        elif ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth == 0:
                objects.append((len(objects), text[start : i + 1], owner[i]))
                gap_start = i + 1
    if depth > 0:
        unterminated.append((text[start:], owner[len(text) - 1]))
    else:
        gap = text[gap_start:]
        if gap.strip(WS):
            last = gap_start + len(gap.rstrip(WS)) - 1
            stray.append((gap.strip(WS), owner[last]))
    return objects, stray, unterminated
