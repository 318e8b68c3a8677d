"""Parse flat Python dict literals in catalog cells, such as ``{'id': 301, 'name': 'Drama'}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.expressions import let, literal_map

# Single-character backslash escapes, mapped to their decoded values.
SHORT_ESCAPES = dict(zip("abfnrtv\\'\"", "\a\b\f\n\r\t\v\\'\"", strict=True)) | {
    "\n": ""
}

_HEX = r"\p{XDigit}"
_CODED = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[0-7]{{1,3}}+)"
_ESCAPE = rf"{_CODED}|\\[^xuUN]"
_STRING = rf"""(?:'(?:[^'\\\n]++|{_ESCAPE})*+'|"(?:[^"\\\n]++|{_ESCAPE})*+")"""
_VALUE = rf"{_STRING}|None|True|False|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PAIR = rf"({_STRING})\s*+:\s*+({_VALUE})"
_OBJECT = rf"\{{\s*+(?:{_PAIR}\s*+(?:,\s*+|(?=\}})))*+\}}"
_LIST = rf"\[\s*+(?:{_OBJECT}\s*+(?:,\s*+|(?=\])))*+\]"


def extract_literal_objects(text: Column, in_list: bool) -> Column:
    """Extract each dict literal as a string.

    Return null unless the entire cell is a single dict, or a list of dicts when ``in_list`` is set.
    """
    is_valid = text.rlike(rf"\A\s*+{_LIST if in_list else _OBJECT}\s*+\z")
    return F.when(is_valid, F.regexp_extract_all(text, F.lit(_OBJECT), 0))


def _decode_numeric_escapes(escapes: Column) -> Column:
    """Decode consecutive numeric escapes together so that surrogate pairs are combined."""

    def to_hex_code_point(escape: Column) -> Column:
        octal_as_hex = F.conv(F.substr(escape, F.lit(2)), 8, 16)
        hex_digits = F.when(escape.rlike(r"\A.[0-7]"), octal_as_hex).otherwise(
            F.substr(escape, F.lit(3))
        )
        return F.lpad(hex_digits, 8, "0")

    code_points = F.array_join(
        F.transform(F.regexp_extract_all(escapes, F.lit(_CODED), 0), to_hex_code_point),
        "",
    )
    return F.decode(F.unhex(F.concat(F.lit("0000FEFF"), code_points)), "UTF-32")


def _unescape(text: Column) -> Column:
    escape_map = literal_map(
        {f"\\{char}": decoded for char, decoded in SHORT_ESCAPES.items()}
    )

    def decode_token(token: Column) -> Column:
        decoded_numeric = F.when(
            token.rlike(rf"\A{_CODED}"), _decode_numeric_escapes(token)
        )
        return F.coalesce(decoded_numeric, F.try_element_at(escape_map, token), token)

    tokens = F.regexp_extract_all(text, F.lit(rf"(?s)(?:{_CODED})++|\\.|[^\\]++"), 0)
    unescaped = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _literal_to_text(value: Column) -> Column:
    unquoted = let(F.substring(value, 2, F.length(value) - 2), _unescape)
    return F.when(value.rlike("""\\A['"]"""), unquoted).when(value != "None", value)


def extract_literal_value(dict_text: Column, key: str) -> Column:
    """Return the value for ``key`` as a string, or null if it is ``None`` or the key is missing.

    If the key is duplicated, the last value is used.
    """
    keys, values = (
        F.regexp_extract_all(dict_text, F.lit(_PAIR), group) for group in (1, 2)
    )
    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    matching_pairs = F.filter(
        pairs, lambda pair: pair["key"].isin(f"'{key}'", f'"{key}"')
    )
    return let(F.try_element_at(matching_pairs, F.lit(-1))["value"], _literal_to_text)
