"""Key paths and value types found in JSON documents.

A path names a key: top-level keys by name, nested object keys joined by
``.``, and ``[]`` after an array's path for its elements, for example
``sequences.questions[].options[].id``. Types are the JSON ones: object,
array, string, number, boolean and null.

Spark has no built-in that walks a document of unknown shape in one pass, so
:func:`paths_in_batches` does it per message inside ``mapInPandas``: Spark
splits and schedules the messages, each task walks its Arrow batches, and
the counting afterwards is an ordinary partial-then-final aggregate.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd


def json_type(value) -> str:
    """JSON type name of a decoded value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def document_paths(text: str | None) -> set[tuple[str, str]]:
    """Distinct ``(path, json_type)`` pairs of one document; empty unless it is one JSON object.

    A document nested too deeply to be read here has none.
    """
    if text is None:
        return set()
    try:
        doc = json.loads(text)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(doc, dict):
        return set()
    found: set[tuple[str, str]] = set()
    stack = [(key, value) for key, value in doc.items()]
    while stack:
        path, value = stack.pop()
        found.add((path, json_type(value)))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
    return found


def paths_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: column ``value`` (text) in, ``path, json_type, messages`` rows out.

    A batch yields each of its pairs once, with the number of its messages
    that hold it. Half of a surrogate pair in a key becomes ``?``.
    """
    for batch in batches:
        found = Counter(pair for text in batch["value"] for pair in document_paths(text))
        if found:
            yield pd.DataFrame(
                {
                    "path": [path.encode("utf-8", "replace").decode() for path, _ in found],
                    "json_type": [kind for _, kind in found],
                    "messages": list(found.values()),
                }
            )
