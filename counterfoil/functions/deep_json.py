"""Parse standard JSON of any depth inside Python tasks. Spark's and Python's parsers both limit nesting."""

import json
import re
from collections.abc import Iterator

_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]++|\\.)*+"|[^\[\]{},:" \t\n\r]++|[^ \t\n\r]"""
)
# Numbers that exceed the maximum decimal precision can only be read as doubles.
_MAX_NUMBER_LENGTH = 100


class Number(str):
    """A JSON number stored as its original text."""


def load(text: str) -> object:
    """Parse exactly one JSON value or raise ValueError. Duplicate keys keep their last value."""
    try:
        return _load_shallow(text)
    except RecursionError:
        return _load_deep(text)


def dump(value: object, depth: int) -> str:
    """Serialize to JSON that Spark can parse, emptying containers beyond `depth` and rounding overlong numbers."""
    if isinstance(value, dict):
        members = [
            f"{json.dumps(key)}:{dump(member, depth - 1)}"
            for key, member in value.items()
            if depth
        ]
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(dump(element, depth - 1) for element in value if depth)}]"
    if isinstance(value, Number):
        return (
            value
            if len(value) <= _MAX_NUMBER_LENGTH
            else repr(float(value)).replace("inf", "1e999")
        )
    return json.dumps(value)


def _load_shallow(text: str, **hooks: type) -> object:
    return json.loads(
        text,
        parse_int=Number,
        parse_float=Number,
        parse_constant=_raise_invalid_json,
        **hooks,
    )


def _load_deep(text: str) -> object:
    """Parse iteratively, decoding each container as it closes with `[]` placeholders for nested containers."""
    stack = [([], [])]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = _load_level(*stack.pop())
            stack[-1][0].append("[]")
            stack[-1][1].append(value)
    if len(stack) > 1:
        _raise_invalid_json("An unclosed bracket")
    return _load_level(*stack[0])


def _load_level(tokens: list[str], child_values: list) -> object:
    children = iter(child_values)
    members = _load_shallow(" ".join(tokens), object_pairs_hook=tuple)
    if tokens[0] == "{":
        return {key: _fill_placeholder(member, children) for key, member in members}
    return (
        [_fill_placeholder(member, children) for member in members]
        if tokens[0] == "["
        else _fill_placeholder(members, children)
    )


def _fill_placeholder(member: object, children: Iterator) -> object:
    return next(children) if member == [] else member


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"{what} is not JSON")
