"""Fallback parser for the rare JSON documents that exceed Spark's limits on key length or nesting depth."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Prefix of the [0, key, value] array that wraps a member with an oversized key. No other number is left unquoted.
BOXED_MEMBER = "[0,"

_LONGEST_KEY, _DEEPEST_LEVEL = 10_000, 500
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
        | (?P<word>true|false|null) | (?P<open>[{\[]) | (?P<mark>[]}:,]) | (?P<end>\Z))""",
    re.VERBOSE,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def within_limits(documents: pa.Array) -> pa.Array:
    """Rewrite each document in the ``json_values.preserve_scalars`` format, returning null for malformed JSON.

    Members with an oversized key are boxed. Containers nested over 500 levels deep are validated but emitted empty.
    """
    return pa.array(
        [text and _rewrite_json(text) for text in documents.to_pylist()], pa.string()
    )


def _rewrite_json(text: str) -> str | None:
    # ``bracket_stack`` holds each open container's closing bracket, and ``boxed_depths`` the depths with an open box.
    output_tokens = []
    bracket_stack = []
    boxed_depths = set()
    expected, can_close, position = "value", False, 0
    while match := _TOKEN.match(text, position):
        kind = match.lastgroup
        token = match[match.lastgroup]
        position = match.end()
        depth = len(bracket_stack)
        if kind == "end":
            return (
                "".join(output_tokens)
                if expected == "," and not bracket_stack
                else None
            )
        if can_close and bracket_stack[-1:] == [token]:
            bracket_stack.pop()
            expected = ","
        elif expected == token and bracket_stack:
            expected = "key" if token == "," and bracket_stack[-1] == "}" else "value"
            token = "," if depth in boxed_depths else token
        elif expected == "key" and kind == "string":
            expected = ":"
            if len(token) > _LONGEST_KEY:
                token = f'"":{BOXED_MEMBER}{token}'
                boxed_depths.add(depth)
        elif expected == "value" and kind == "open":
            bracket_stack.append("}" if token == "{" else "]")
            expected = "key" if token == "{" else "value"
        elif expected == "value" and kind != "mark":
            expected = ","
            token = {"string": f'"\\{token}', "number": f'"{token}"', "word": token}[
                kind
            ]
        else:
            return None
        can_close = kind == "open" or expected == ","
        if expected == "," and len(bracket_stack) in boxed_depths:
            boxed_depths.remove(len(bracket_stack))
            token += "]"
        if min(depth, len(bracket_stack)) <= _DEEPEST_LEVEL:
            output_tokens.append(token)
    return None
