"""A reversible chat template whose output can be parsed regardless of the turns' content."""

import re
from collections.abc import Sequence
from typing import NamedTuple

BEGIN, END = "<s>", "</s>"
# Opening and closing markers per role. Any other role name is written between ROLE_MARKERS.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", END),
}
ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *ROLE_MARKERS,
    *[marker for pair in TURN_MARKERS.values() for marker in pair],
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
# Matches a control string with any number of backslashes after its first character.
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    r"""Escape control strings: `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`."""
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render(turns: Sequence[Turn]) -> str:
    """Render turns as text, e.g. `<s>[INST]question[/INST][REPLY]answer</s>`."""
    rendered = [BEGIN]
    for role, text in turns:
        opening, closing = TURN_MARKERS.get(role) or (
            escape(role).join(ROLE_MARKERS),
            END,
        )
        rendered += [opening, escape(text), closing]
    return "".join(rendered)


def parse(rendered: str) -> list[Turn]:
    """Parse turns from rendered text, or from any substring made up of complete turns."""
    _, *parts = _CONTROL_PATTERN.split(rendered)
    turns, custom_role = [], ""
    for marker, content in zip(parts[::2], map(unescape, parts[1::2]), strict=True):
        if marker in _ROLE_BY_OPENING_MARKER:
            turns.append(Turn(_ROLE_BY_OPENING_MARKER[marker], content))
        elif marker == ROLE_MARKERS[0]:
            custom_role = content
        elif marker == ROLE_MARKERS[1]:
            turns.append(Turn(custom_role, content))
    return turns
