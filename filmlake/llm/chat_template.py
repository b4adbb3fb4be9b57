"""Chat template: role markers, escaping of control strings in message text, and parsing.

A window is formatted as ``<s>[SYS]...[/SYS][INST]...[/INST][ANS]...</s>``. A turn with any other role is formatted as
``[ROLE]name[/ROLE]...[/TURN]``.
"""

import re

BEGIN, END = "<s>", "</s>"

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", END),
}
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}
_TAG = r"/?(?:SYS|INST|ANS|ROLE|TURN)\]"
_CONTROL = re.compile(rf"(</?s>|\[{_TAG})")
# Matches the first character of a control string, even if backslashes already follow that character.
_OPENER = rf"(<(?=\\*/?s>)|\[(?=\\*{_TAG}))"
_PLAIN = re.compile(_OPENER)
_ESCAPED = re.compile(rf"{_OPENER}\\")


def escape(text: str) -> str:
    """Insert a backslash after the first character of every control string, leaving other text unchanged."""
    return _PLAIN.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing markers for a role."""
    return _ROLE_MARKERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "[/TURN]")


def parse(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the role and unescaped text of each turn."""
    parts = iter(_CONTROL.split(window.removeprefix(BEGIN))[1:])
    turns = []
    segments = zip(parts, parts)
    for opening, text in segments:
        role, text = (
            (_ROLE_BY_OPENING_MARKER[opening], text)
            if opening in _ROLE_BY_OPENING_MARKER
            else (unescape(text), next(segments)[1])
        )
        turns.append((role, unescape(text)))
        if next(segments, None) != (get_role_markers(role)[1], ""):
            raise ValueError(f"a turn of the role {role!r} is not closed")
    return turns
