"""Column expressions for rendering and parsing the chat template.

A window looks like this::

    <s>
    [SYS]Be brief.[/SYS]
    [INST]What time is it?[/INST]
    [ROLE]tool[TEXT]12:00[/ROLE]
    [BOT]Noon.</s>

Control strings in the text are escaped by inserting a backslash after their first character, even if backslashes
are already present there. This prevents text from closing its turn or opening another. Escaping is reversible and
leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

WINDOW_START = "<s>\n"
MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[BOT]", "</s>"),
}
# For any other role, the role name goes between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

CONTROL_STRINGS = (
    WINDOW_START.strip(),
    *(marker for pair in MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

_CONTROL_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)
_OPENING_MARKER_PATTERN = "|".join(
    re.escape(opening) for opening, _ in MARKERS.values()
)
_CLOSING_MARKER_PATTERN = "|".join(
    re.escape(markers[-1]) for markers in (*MARKERS.values(), CUSTOM_ROLE_MARKERS)
)
_TURN_PATTERN = rf"(?s)(?:({_OPENING_MARKER_PATTERN})|{re.escape(CUSTOM_ROLE_MARKERS[0])}(.*?){re.escape(CUSTOM_ROLE_MARKERS[1])})(.*?)(?:{_CLOSING_MARKER_PATTERN})\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_LOOKAHEAD}", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with its role markers and a trailing newline."""
    role_marker, text_marker, end_marker = map(F.lit, CUSTOM_ROLE_MARKERS)
    opening = F.concat(role_marker, escape(role), text_marker)
    closing = end_marker
    for role_name, (role_opening, role_closing) in MARKERS.items():
        opening = F.when(role == role_name, role_opening).otherwise(opening)
        closing = F.when(role == role_name, role_closing).otherwise(closing)
    return F.concat(opening, escape(text), closing, F.lit("\n"))


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into an array of turns, each with its ``role`` and unescaped ``text``."""
    role_by_marker = F.create_map(
        *(
            F.lit(value)
            for role, (opening, _) in MARKERS.items()
            for value in (opening, role)
        )
    )

    def parse_turn(turn: Column) -> Column:
        opening, custom_role, text = (
            F.regexp_extract(turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        role = F.coalesce(
            F.try_element_at(role_by_marker, opening), unescape(custom_role)
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(window_text, F.lit(_TURN_PATTERN), 0), parse_turn
    )
