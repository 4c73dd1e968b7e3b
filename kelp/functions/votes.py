"""Parsing of ``user,colour`` vote lines.

A vote line is split on commas after its trailing commas are removed; the first
field is the user and the second the colour, both lower-cased and kept exactly
(spaces included) unless trimming is asked for. Later fields are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kelp.functions.text import lower_text

# The colours the users-per-colour jobs accept, in the order they are listed.
ALLOWED_COLOURS = ("green", "red", "blue")

# Leading or trailing white space: Unicode White_Space plus the separator
# controls U+001C..U+001F, which a Unicode-aware strip also removes.
_EDGE_SPACE = "(?U)^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+\\z"


@dataclass(frozen=True)
class VoteFields:
    """Columns derived from one raw vote value."""

    is_null: Column
    has_comma: Column
    has_colour: Column
    user: Column
    colour: Column


def _strip_edges(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def vote_fields(value: Column, trim: bool = False) -> VoteFields:
    """Derive user and colour from a raw ``user,colour`` value.

    ``has_comma``  the raw value holds a comma (the filter the vote jobs apply).
    ``has_colour`` a comma remains once trailing commas are removed; when it
                   is false the line has no colour field and is rejected.
    ``user`` and ``colour`` are null when ``has_colour`` is false.
    """
    stripped = F.rtrim(value, F.lit(","))
    has_colour = F.instr(stripped, ",") > 0
    parts = F.split(stripped, ",", 3)
    user = lower_text(F.get(parts, 0))
    colour = lower_text(F.get(parts, 1))
    if trim:
        user = _strip_edges(user)
        colour = _strip_edges(colour)
    return VoteFields(
        is_null=value.isNull(),
        has_comma=F.instr(value, ",") > 0,
        has_colour=has_colour,
        user=F.when(has_colour, user),
        colour=F.when(has_colour, colour),
    )
