"""Parsers for arrays embedded in text: the objects in a JSON file and the product list in a page's script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import SPACE_CLASS, ColumnOrName

# The JavaScript variable that holds the vendor's product list.
VENDOR_LIST_VARIABLE = "allmodels"

# Possessive quantifiers make Java's regex engine iterate instead of recurse, so long lists cannot overflow the stack.
_OPTIONAL_WHITESPACE = rf"{SPACE_CLASS}*+"
_STRING_LITERAL = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def _array_pattern(element: str) -> str:
    return rf"\[{_OPTIONAL_WHITESPACE}(?:{element}{_OPTIONAL_WHITESPACE}(?:,{_OPTIONAL_WHITESPACE}{element}{_OPTIONAL_WHITESPACE})*+)?+\]"


_VENDOR_LIST_PATTERN = rf"(?s){VENDOR_LIST_VARIABLE}{_OPTIONAL_WHITESPACE}={_OPTIONAL_WHITESPACE}({_array_pattern(_array_pattern(_STRING_LITERAL))})?+"


def extract_vendor_list(html: ColumnOrName) -> Column:
    """Extract the array of string arrays from the page's first assignment to ``VENDOR_LIST_VARIABLE``.

    Returns null if the assignment is missing, or if its value is truncated or has a different structure.
    """
    array_literal = F.regexp_extract(html, _VENDOR_LIST_PATTERN, 1)
    minified = F.regexp_replace(
        array_literal, rf"(?s)({_STRING_LITERAL})|{SPACE_CLASS}++", "$1"
    )
    return F.from_json(minified, "array<array<string>>", _LENIENT_JSON_OPTIONS)


def parse_json_objects(json_col: str, fields_ddl: str) -> Column:
    """Parse ``json_col`` as an array of structs with the given fields; null unless it is one complete array of objects.

    On its own, ``from_json`` accepts a single object as an array and ignores text after the closing bracket. Parsing
    ``[<json>,<sentinel>]`` detects both cases, because the parser only reaches the sentinel if the input is well
    formed. The sentinel contains the input's hash, so the input cannot forge it.
    """
    digest = F.sha2(json_col, 256)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',[{"_end":"'), digest, F.lit('"}]]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def unwrap_if_valid(parsed: Column) -> Column:
        objects = F.get(parsed, 0)
        sentinel = F.get(parsed, 1)
        is_valid = (
            (F.size(parsed) == 2)
            & (F.get(sentinel, 0)["_end"] == digest)
            & F.forall(objects, F.isnotnull)
        )
        return F.when(
            is_valid, F.transform(objects, lambda entry: entry.dropFields("_end"))
        )

    parsed = F.from_json(
        wrapped_json, f"array<array<struct<{fields_ddl},_end:string>>>", strict_options
    )
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
