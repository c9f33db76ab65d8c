"""JSON parsing without limits on size, nesting depth or numeric precision.

Spark's JSON functions return null for long strings, deep nesting and long numbers, just as they do
for malformed input, which would reject valid files. Documents are therefore parsed in Python, and
their values are passed to Spark as text for casting.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator


class RawJson(str):
    """JSON text that is serialized verbatim. Numbers are stored this way to preserve precision."""


_JSON_TYPE_NAMES = {
    str: "string",
    RawJson: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_TOKEN = re.compile(r'[][{}]|(?:"(?:[^"\\]++|\\.)*+"|[^][{}"]++)++|"', re.DOTALL)


def parse(text: str) -> object:
    """Parse text as exactly one JSON value. Raises `ValueError` for any other input."""
    try:
        return _parse_with_placeholders(text, [])
    except RecursionError:
        return _parse_iteratively(text)


def members(record: dict) -> list[tuple]:
    """Return the name, JSON type and text of each top-level field in a record."""
    return [
        (_encode_utf8(name), (_JSON_TYPE_NAMES[type(value)], _serialize_value(value)))
        for name, value in record.items()
    ]


def leaves(record: dict) -> list[tuple]:
    """Return the path of each leaf field at any depth, with the JSON type and text of its values.

    Paths are JSON pointers, with `~*` as a wildcard for array elements. A wildcard path has one
    value per element, null if the element lacks the field. Arrays within arrays are kept as JSON text.
    """
    values_by_path: dict[str, list] = {}
    for path, value in _iter_leaves(record, "") if record else ():
        if not isinstance(value, list):
            values_by_path[path] = [value]
        elif not value:
            values_by_path[f"{path}/~*"] = []
        else:
            elements = [dict(_iter_leaves(element, f"{path}/~*")) for element in value]
            for leaf_path in dict.fromkeys(
                leaf_path for element in elements for leaf_path in element
            ):
                values_by_path[leaf_path] = [
                    element.get(leaf_path) for element in elements
                ]
    return [
        (
            _encode_utf8(path),
            [
                (_JSON_TYPE_NAMES[type(value)], _serialize_value(value))
                for value in values
            ],
        )
        for path, values in values_by_path.items()
    ]


def _iter_leaves(value: object, path: str) -> Iterator[tuple[str, object]]:
    stack = [(path, value)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict) and value:
            for name, member in value.items():
                stack.append(
                    (f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member)
                )
        else:
            yield path, value


def _parse_with_placeholders(text: str, replacements: list) -> object:
    """Parse text, replacing each `NaN` placeholder (invalid in JSON) with the next replacement."""

    def resolve_placeholder(name: str) -> object:
        if not replacements:
            raise ValueError(f"{name} is not JSON")
        return replacements.pop()

    replacements.reverse()
    return json.loads(
        text, parse_int=RawJson, parse_float=RawJson, parse_constant=resolve_placeholder
    )


def _parse_iteratively(text: str) -> object:
    """Parse JSON without recursion by decoding each array and object at its closing bracket."""
    stack: list[tuple[list, list]] = [([], [])]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(_parse_with_placeholders("".join(tokens), children))
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return _parse_with_placeholders("".join(stack[0][0]), stack[0][1])


def _serialize_value(value: object) -> bytes | None:
    """Serialize strings verbatim and other values as compact JSON. Returns None for null."""
    if value is None or isinstance(value, str):
        return None if value is None else _encode_utf8(value)
    output, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, (dict, list)) and value:
            is_object = isinstance(value, dict)
            parts = []
            for name, member in value.items() if is_object else enumerate(value):
                delimiter = "," if parts else "{" if is_object else "["
                key_prefix = (
                    f"{json.dumps(name, ensure_ascii=False)}:" if is_object else ""
                )
                parts += [RawJson(delimiter + key_prefix), member]
            stack += [RawJson("}" if is_object else "]"), *reversed(parts)]
        else:
            is_raw_json = isinstance(value, RawJson)
            output.append(
                value if is_raw_json else json.dumps(value, ensure_ascii=False)
            )
    return _encode_utf8("".join(output))


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, escaping lone surrogates, which are valid JSON but not encodable."""
    return text.encode(errors="backslashreplace")
