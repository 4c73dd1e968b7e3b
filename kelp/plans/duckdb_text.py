"""Text rules written as DuckDB SQL, for the expected-result queries that test the jobs.

DuckDB's ``lower()`` maps every capital sigma to the medial form and drops the
dot of a dotted capital I, and its ``upper()`` uses one-to-one mappings only.
These helpers patch exactly those cases so the SQL states the same Unicode
case mapping the jobs apply.
"""

from __future__ import annotations

# A capital sigma lower-cases to the final form after a letter when no letter follows.
_SIGMA_FIX = "'([\\p{L}\\p{M}][\\p{M}''’·]*)σ([^\\p{L}\\p{M}]|$)', '\\1ς\\2', 'g'"


def duck_lower(col: str) -> str:
    lowered = f"lower(replace({col}, 'İ', 'i̇'))"
    return f"regexp_replace(regexp_replace({lowered}, {_SIGMA_FIX}), {_SIGMA_FIX})"


def duck_tokens(col: str) -> str:
    return (
        f"CASE WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({duck_lower(col)}, ' '), ' ') END"
    )


# DuckDB's upper() uses one-to-one mappings only; the characters whose full
# upper-case form is several letters (sharp s and the Latin ligatures) are
# expanded first.
_DUCK_UPPER_EXPANSIONS = (
    ("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST"),
)


def duck_upper(col: str) -> str:
    for src, dst in _DUCK_UPPER_EXPANSIONS:
        col = f"replace({col}, '{src}', '{dst}')"
    return f"upper({col})"


