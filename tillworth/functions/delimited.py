"""Strict validation and parsing of delimited lines.

A field that starts with a double quote must have its closing quote right before a delimiter or the end of the line.
Inside it, delimiters are literal and quotes are escaped by doubling. A quote anywhere else is literal. Spark's CSV
reader silently repairs malformed lines, but they need to be detected so that they can be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
MISSING_MARKERS = ("", "NA")


def _escape_delimiter(delimiter: str) -> str:
    return f"\\x{ord(delimiter):02x}"


def _field_pattern(delimiter: str, value_pattern: str | None = None) -> str:
    """Build a regex for one optionally quoted field, limited to ``value_pattern`` (if given) or a missing marker."""
    if value_pattern:
        alternatives = "|".join([value_pattern, *MISSING_MARKERS])
        return f'(?:{alternatives}|"(?:{alternatives})")'
    # Possessive quantifiers never backtrack, so very long fields match in linear time without growing the stack.
    return f'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{_escape_delimiter(delimiter)}]*+)'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(f"\\A(?:{pattern})\\z")


def has_valid_quoting(line: Column, delimiter: str) -> Column:
    """Return whether every field in the line is well-formed, regardless of the field count."""
    return matches_fully(
        line,
        f"{_field_pattern(delimiter)}(?:{_escape_delimiter(delimiter)}{_field_pattern(delimiter)})*+",
    )


def has_fields(line: Column, delimiter: str, patterns: Sequence[str | None]) -> Column:
    """Return whether the line has one matching or missing value per pattern. A None pattern matches any field."""
    return matches_fully(
        line,
        _escape_delimiter(delimiter).join(
            _field_pattern(delimiter, pattern) for pattern in patterns
        ),
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, preserving their quotes. The line must have valid quoting."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(f"({_field_pattern(delimiter)}){_escape_delimiter(delimiter)}"),
        1,
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, delimiter)
    )


def field_text(field: str) -> Column:
    """Unquote a field from ``split_fields``, given as a SQL expression. Missing values become null."""
    missing_literals = ", ".join(
        f"""'{marker}', '"{marker}"'""" for marker in MISSING_MARKERS
    )
    return F.expr(f"""CASE WHEN {field} IN ({missing_literals}) THEN NULL
                 WHEN startswith({field}, '"') THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
                 ELSE {field} END""")
