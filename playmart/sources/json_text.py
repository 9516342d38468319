"""Splitting text that holds one or more JSON objects, and reading values.

Raw log lines and song files may hold several objects written back to back
(``{...}{...}``), pretty-printed over many lines. Spark's JSON reader keeps
only the first object of such text, so the split is done here with one
regular expression: it walks the text, skipping quoted strings, and marks
every closing brace that is followed (after white space) by an opening one.
The objects are then parsed with ``parse_json`` into variants and values are
read with ``variant_get`` by JSON path. All of it runs as built-in
expressions inside the scan's stage; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches, from where the previous match ended, the text of one top-level
# object up to and including its closing brace, when another object follows.
# Quoted strings (with escapes) are consumed whole, so braces inside them
# never split; a closing brace not followed by an opening one is ordinary
# text. Possessive quantifiers keep the walk linear.
OBJECT_BOUNDARY = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\s*\{))*+\})'

# Separator placed between objects: a raw NUL cannot occur in valid JSON text.
SEPARATOR = "\u0000"


# Stands behind a parsed piece to show where it ends.
END_MARK = "~end~"

# Characters JSON treats as white space between values.
JSON_SPACE = " \t\r\n"


def split_objects(text: Column) -> Column:
    """array<string> of the top-level objects' own text, outer white space
    removed, in order. White-space-only text gives an empty array.

    Only text where a closing brace is followed by an opening one can hold
    several objects; any other text is one piece, trimmed, which skips the
    string-aware walk for nearly every line.
    """
    single = F.array(F.btrim(text, F.lit(JSON_SPACE)))
    marked = F.regexp_replace(text, F.lit(OBJECT_BOUNDARY), F.lit("$1" + SEPARATOR))
    pieces = F.split(marked, SEPARATOR)
    several = F.transform(pieces, lambda p: F.btrim(p, F.lit(JSON_SPACE)))
    chosen = F.when(text.rlike(r"\}\s*\{"), several).otherwise(single)
    return F.filter(chosen, lambda p: p != "")


def parse_enclosed(piece: Column) -> Column:
    """The piece parsed as the first element of an array that ends with a mark.

    The parser ignores whatever follows a complete value, so a piece such as
    ``{...}}`` or ``{...}, {...}`` would pass on its own. In the array, only a
    piece that is exactly one value leaves the mark in second place."""
    return F.try_parse_json(F.concat(F.lit("["), piece, F.lit(f',"{END_MARK}"]')))


def is_one_object(piece: Column, enclosed: Column) -> Column:
    """True when the piece is one well-formed JSON object and nothing else."""
    return F.coalesce(piece.startswith("{") & piece.endswith("}")
                      & (F.variant_get(enclosed, "$[1]", "string") == END_MARK)
                      & F.variant_get(enclosed, "$[2]", "string").isNull(), F.lit(False))


def enclosed_text(enclosed: Column, path: str) -> Column:
    """``value_text`` of a piece parsed with ``parse_enclosed``."""
    return value_text(enclosed, "$[0]" + path.removeprefix("$"))


def to_number(text: Column, kind: str) -> Column:
    """The text as a number of SQL type ``kind``, NULL if it is none. Integers
    may be written with an exponent; type suffixes (``12d``) are refused."""
    plain = F.when(~text.rlike("[a-zA-Z]$"), text)
    value = plain.try_cast(kind)
    if kind in ("smallint", "int", "bigint"):
        exact = plain.try_cast("decimal(38,9)")
        whole = F.when(exact == F.floor(exact), exact.cast("decimal(38,0)").cast("string"))
        value = F.coalesce(value, F.when(plain.rlike("[eE]"), whole).try_cast(kind))
    return value


def value_text(obj: Column, path: str) -> Column:
    """The value at a JSON path as text: strings unescaped, numbers as
    written in canonical form, nested values as JSON; NULL when the key is
    missing or the value is JSON null."""
    return F.variant_get(obj, path, "string")


def key_path(name: str) -> str:
    """JSON path selecting top-level key ``name`` exactly (case-sensitive)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
