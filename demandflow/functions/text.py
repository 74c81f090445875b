"""Search terms, report labels and audit messages as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the report for the blank search term (the term that selects every
# described item).
DEFAULT_LABEL = "Biscuit"


def term_pattern(term: Column) -> Column:
    """The match pattern of a search term: the term lower-cased, nothing else.

    ``%`` and ``_`` in a term keep their LIKE meaning (any run, any one
    character); spaces are kept and no Unicode normalization is applied.
    """
    return F.lower(term)


def term_label(term: Column, default_label: str = DEFAULT_LABEL) -> Column:
    """The report label of a search term: upper-cased, or the default when blank."""
    return F.when(term == F.lit(""), F.lit(default_label)).otherwise(F.upper(term))


def like_literal(pattern: str) -> str:
    """A substring LIKE pattern for Spark: ``%pattern%`` with backslashes escaped.

    Spark's LIKE treats a backslash as its escape character, so a literal
    backslash in a term is doubled to keep meaning "a backslash".
    """
    return "%" + pattern.replace("\\", "\\\\") + "%"


def described(description: Column) -> Column:
    """True for descriptions a network can match: not null and not empty."""
    return description.isNotNull() & (description != F.lit(""))


def matches_pattern(description: Column, pattern: str) -> Column:
    """Case-insensitive substring match of a description against a term pattern."""
    return described(description) & F.lower(description).like(like_literal(pattern))


def none_text(col: Column) -> Column:
    """Text of a value as a console print shows it: ``None`` for a missing value."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def upload_message(*fields: Column) -> Column:
    """Audit message ``a | b | ... uploaded`` with missing fields shown as None."""
    parts = []
    for i, field in enumerate(fields):
        if i:
            parts.append(F.lit(" | "))
        parts.append(none_text(field))
    parts.append(F.lit(" uploaded"))
    return F.concat(*parts)
