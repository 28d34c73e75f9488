"""Strict JSON parsing on top of ``from_json``.

``from_json`` stops at the end of the first value, so it would accept ``{"a": 1} junk``. To detect
trailing content, the input is wrapped as ``{"MARKER": [text, {"MARKER": true}]}``. The marker
object is the second and last element only if the input is exactly one value. The marker is
randomly generated per process, so stored data cannot spoof it.
"""

from uuid import uuid4

_MARKER = f"m{uuid4().hex[:12]}"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one well-formed JSON object. The result is never null."""
    items = f"array(struct(boolean(NULL) AS {_MARKER}), struct(true AS {_MARKER}))"
    expected = f"struct({items} AS {_MARKER}, string(NULL) AS flaw)"
    return f"({try_parse_object(text, 'struct<>')} <=> {expected})"


def try_parse_object(text: str, struct_type: str) -> str:
    """Validate and parse a JSON object in one pass; see `is_well_formed`, `get_parsed_object`."""
    fields = struct_type.removeprefix("struct<").removesuffix(">")
    item_type = (
        f"struct<{fields},{_MARKER}:boolean>"
        if fields
        else f"struct<{_MARKER}:boolean>"
    )
    return (
        f"""from_json(concat('{{"{_MARKER}":[', {text}, ',{{"{_MARKER}":true}}]}}'), """
        f"'{_MARKER} array<{item_type}>, flaw string', "
        f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'flaw'))"
    )


def get_parsed_object(parsed: str) -> str:
    """Extract the parsed struct from a `try_parse_object` result."""
    return f"get({parsed}.{_MARKER}, 0)"


def is_well_formed(parsed: str, text: str) -> str:
    """Check whether `try_parse_object` read a well-formed object, as defined by `is_json_object`.

    The corrupt record column (``flaw``) is set for both syntax errors and field type mismatches.
    Only those rows are reparsed to distinguish the two.
    """
    is_single_value = f"size({parsed}.{_MARKER}) <=> 2 AND get({parsed}.{_MARKER}, 1).{_MARKER} IS TRUE"
    is_object = f"{get_parsed_object(parsed)} IS NOT NULL"
    return f"if({parsed}.flaw IS NULL, {is_single_value} AND {is_object}, {is_json_object(text)})"


def parse_json_array(text: str, struct_type: str) -> str:
    """Parse a JSON array into structs. Non-object elements have null fields."""
    parsed_array = f"from_json({text}, 'array<{struct_type}>')"
    per_element_fallback = f"transform(from_json({text}, 'array<string>'), item -> from_json(item, '{struct_type}'))"
    return f"if(startswith({text}, '['), coalesce({parsed_array}, {per_element_fallback}), NULL)"
