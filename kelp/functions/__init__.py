"""Column expressions shared by the operators and jobs."""

from kelp.functions.text import lower_text, upper_text, space_tokens
from kelp.functions.votes import VoteFields, vote_fields, ALLOWED_COLOURS
from kelp.functions.transactions import (
    decode_transaction_values,
    json_kind,
    INSTANT_PATTERN,
    REJECT_REASONS,
)

__all__ = [
    "lower_text",
    "upper_text",
    "space_tokens",
    "VoteFields",
    "vote_fields",
    "ALLOWED_COLOURS",
    "decode_transaction_values",
    "REJECT_REASONS",
    "json_kind",
    "INSTANT_PATTERN",
]
