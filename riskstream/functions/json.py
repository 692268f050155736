"""JSON helpers on top of Spark's built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON object parses to a non-null map; arrays, scalars, JSON null, empty
# text and cut-off or non-JSON text parse to null. Spark's parser accepts
# NaN and Infinity as numbers, as the message producers write them.
_ANY_OBJECT = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# JSON strings stand in double quotes only.
STRICT = {"allowSingleQuotes": "false"}


def only_object(text: Column | str, kind: str | T.DataType) -> Column:
    """The text parsed as ``kind`` (a struct or map) if it is exactly one JSON object, else null.

    Spark's parser ignores what follows a value. Put into an array before an
    empty object, a text that holds more or less than one value gives no array
    of two.
    """
    schema = f"array<{kind if isinstance(kind, str) else kind.simpleString()}>"
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), schema, STRICT)
    return F.try_element_at(F.filter(F.array(values), lambda v: F.size(v) == 2), F.lit(1))[0]  # parsed once


def as_object_map(text: Column | str) -> Column:
    """The top-level members of a JSON object as a map of raw texts.

    Null when the text is not a JSON object. A member that is JSON null maps
    to null; strings map to their content and other values to their JSON text.
    """
    return only_object(text, _ANY_OBJECT)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object, false otherwise (never null)."""
    return F.coalesce(as_object_map(text).isNotNull(), F.lit(False))


def bare_non_finite(json_text: Column, numeric_keys: list[str]) -> Column:
    """Write non-finite doubles of the given keys as bare JSON numbers.

    ``to_json`` writes NaN and infinities as quoted text; message readers
    expect the bare tokens. Inside a JSON string every quote is escaped, so
    the pattern below only ever matches a member of the object itself.
    """
    keys = "|".join(numeric_keys)
    return F.regexp_replace(json_text, f'"({keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = r'[^{}\[\]"]*+'
_INSIDE = f"{_PLAIN}(?:{_STRING}{_PLAIN})*+"
_FLAT_MEMBER = rf"\s*{_STRING}\s*:\s*(?:{_STRING}|[^\s\",{{}}\[\]]++|\[{_INSIDE}\]|\{{{_INSIDE}\}})\s*,"


def number_as_written(json_text: Column, key: str, parsed: Column) -> Column:
    """``parsed``, or for a number its digits as the object's text has them (``812.50``, not ``812.5``).

    Steps over the members before it; behind a deeply nested one the parsed text stays.
    """
    token = F.regexp_extract(json_text, rf'^\s*\{{(?:{_FLAT_MEMBER})*\s*"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(parsed.rlike(r"^-?[0-9]") & (token != ""), token).otherwise(parsed)
