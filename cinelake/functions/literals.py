"""Read Python-literal record lists (``[{'id': 1, 'name': 'Drama'}, ...]``).

The deliveries store nested lists as Python ``repr`` text, not JSON: strings may
be single- or double-quoted, missing values are written ``None`` and non-ASCII
characters may appear as ``\\xNN`` escapes.  Spark's JSON reader already accepts
single quotes and backslash escapes, so two JVM-side regular expressions bridge
the rest and ``from_json`` does the parsing.  No Python runs on executors.

A value yields records only when the whole text is one bracketed list that
parses completely: null, junk, cut-off text and a lone record without brackets
give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``None`` outside any quoted string becomes JSON ``null``.  The \G anchor walks
# the text token by token (plain characters or whole quoted strings), so a
# ``None`` inside a name such as 'None Smith' is never touched.
_BARE_NONE = r"""\G((?:[^'"N]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+)None"""
# ``\xNN`` (Python escape) becomes ``\u00NN`` (JSON escape) unless the backslash
# is itself escaped.
_HEX_ESCAPE = r"""(?<!\\)((?:\\\\)*+)\\x"""
# Bare ``True`` / ``False`` outside quoted strings become JSON booleans.
_BARE_TRUE = r"""\G((?:[^'"T]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+)True"""
_BARE_FALSE = r"""\G((?:[^'"F]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+)False"""
_STRING = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
# ``\UNNNNNNNN`` (Python escape), unless its backslash is itself escaped.
_LONG_ESCAPE = r"""(?<=(?<!\\)(?:\\\\){0,9})\\U(?=[0-9a-fA-F]{8})"""
#: Start of a value that is neither a string nor missing.
NOT_TEXT = r"""(?!None)[^'"\s]"""
#: Start of a string.
TEXT = r"""['"]"""
_WHITE_SPACE = " \t\n\r\f\u000b"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def record_schema(*fields: str) -> T.ArrayType:
    """Array-of-records schema that reads the named keys as text.

    Keys are read as strings whatever their literal type, so an integer id
    comes back as its digits and other keys of the record are skipped.
    """
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def without_values(text: Column, key: str, start: str) -> Column:
    """Rename ``key`` wherever its value begins like the pattern ``start``, so that readers of ``key`` find none."""
    here = rf"""{key}\%d(?=\s*+:\s*+{start})"""
    walk = rf"""\G((?:[^'"]++|(?!(['"]){here % 2}){_STRING})*+)(['"]){here % 3}"""
    return F.when(text.rlike(rf"""(['"]){here % 1}"""), F.regexp_replace(text, walk, f"$1$3-{key}$3")).otherwise(text)


def _decode_long_escapes(text: Column) -> Column:
    """Put the characters themselves for ``\\UNNNNNNNN`` escapes."""
    character = lambda p: F.decode(F.unhex(F.substring(p, 1, 8)), "UTF-32")
    decoded = lambda p, i: F.when(i == 0, p).otherwise(F.concat(character(p), F.substring(p, 9, 2**31 - 1)))
    return F.array_join(F.transform(F.split(text, _LONG_ESCAPE), decoded), "")


def literal_as_json(text: Column) -> Column:
    """Rewrite Python-literal text into JSON text that Spark's reader accepts.

    A ``name`` that is not a string is left out.

    The escape and boolean rewrites run only on values that hold a ``\\x``
    or the words ``True`` / ``False`` at all, which keeps those per-character
    scans off most rows.
    """
    # Conditions look at the text as delivered, so no rewrite runs twice.
    named = without_values(text, "name", NOT_TEXT)
    decoded = F.when(text.contains("\\U"), _decode_long_escapes(named)).otherwise(named)
    escaped = F.when(text.contains("\\x"), F.regexp_replace(decoded, _HEX_ESCAPE, "$1\\\\u00")).otherwise(decoded)
    nulls = F.regexp_replace(escaped, _BARE_NONE, "$1null")
    booleans = F.regexp_replace(F.regexp_replace(nulls, _BARE_TRUE, "$1true"), _BARE_FALSE, "$1false")
    return F.when(text.contains("True") | text.contains("False"), booleans).otherwise(nulls)


def is_bracketed(text: Column) -> Column:
    """True when the text, without surrounding white space, starts with '[' and ends with ']'."""
    core = F.trim(text, F.lit(_WHITE_SPACE))
    return core.startswith("[") & core.endswith("]")


def parse_record_list(text: Column, schema: T.ArrayType) -> Column:
    """Array of records for a bracketed list, else null (junk, cut-off, lone record).

    A ``name`` that is not a string reads as missing.
    """
    # As the only value of a record, the list can have nothing after it.
    whole = F.concat(F.lit('{"list":'), literal_as_json(text), F.lit("}"))
    parsed = F.from_json(whole, T.StructType([T.StructField("list", schema)]), _JSON_OPTIONS)
    return F.when(is_bracketed(text), parsed["list"])


def usable_names(records: Column) -> Column:
    """Names of the records whose name is a non-empty string, in list order."""
    kept = F.filter(records, lambda r: r["name"].isNotNull() & (r["name"] != F.lit("")))
    return F.transform(kept, lambda r: r["name"])


GENRE_RECORD = record_schema("id", "name")
CREW_RECORD = record_schema("job", "name")


def genre_names(genres: Column) -> Column:
    """Genre names of a film in list order; empty array when there are none."""
    return F.coalesce(usable_names(parse_record_list(genres, GENRE_RECORD)), F.array().cast("array<string>"))


def director_names(crew: Column) -> Column:
    """Names of the crew records whose job is exactly 'Director' and whose name
    is a non-empty string, in list order; null when the list is unreadable."""
    crew_records = parse_record_list(crew, CREW_RECORD)
    directors = F.filter(
        crew_records,
        lambda r: (r["job"] == F.lit("Director")) & r["name"].isNotNull() & (r["name"] != F.lit("")),
    )
    return F.transform(directors, lambda r: r["name"])


def first_director(crew: Column) -> Column:
    """Name of the first director record (see :func:`director_names`), or null."""
    return F.get(director_names(crew), 0)
