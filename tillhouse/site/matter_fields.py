"""Parse the top-level fields of a YAML or TOML front matter block.

A scalar is returned as a string, and a list as the strings of its scalar items. Nested mappings
become empty lists, and null fields are omitted.
"""

import sys
import tomllib
from collections.abc import Iterator
from datetime import date, time

import yaml
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Field = str | list[str]

# Plain scalars that YAML resolves to null.
_NULL_LITERALS = ("", "~", "null", "Null", "NULL")


def yaml_fields(text: str) -> dict[str, Field] | None:
    """Parse YAML fields. Return None if the text is invalid, or is neither empty nor a mapping.

    Fields are built from the parser's event stream, because composing a node tree from deeply
    nested input would overflow the stack and crash the worker.
    """
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        events, anchors = yaml.parse(text, loader), {}
        root = next(
            (event for event in events if isinstance(event, yaml.NodeEvent)), None
        )
        is_mapping = isinstance(root, yaml.MappingStartEvent)
        if root and not is_mapping and _parse_event_value(root, anchors) is not None:
            return None
        nodes = _children(events, anchors) if is_mapping else []
        if any(isinstance(event, yaml.DocumentStartEvent) for event in events):
            return None
    except yaml.YAMLError:
        return None
    fields = {
        name: field
        for name, field in zip(nodes[::2], nodes[1::2])
        if isinstance(name, str)
    }
    return {name: field for name, field in fields.items() if field is not None}


def toml_fields(text: str) -> dict[str, Field] | None:
    """Parse TOML fields. Return None if the text cannot be parsed."""

    def to_field(value: object) -> Field:
        if isinstance(value, list | dict):
            items = value if isinstance(value, list) else []
            return [
                to_field(item) for item in items if not isinstance(item, list | dict)
            ]
        if isinstance(value, bool):
            return str(value).lower()
        return value.isoformat() if isinstance(value, date | time) else str(value)

    try:
        return {
            name: to_field(value)
            for name, value in tomllib.loads(text, parse_float=str).items()
        }
    except (ValueError, RecursionError):
        return None


def _children(events: Iterator[yaml.Event], anchors: dict) -> list[Field | None]:
    """Consume a mapping after its start event and return its alternating keys and values."""
    children, collection_stack = [], []
    for event in events:
        if isinstance(event, yaml.CollectionEndEvent):
            if not collection_stack:
                break
            collection_stack.pop()
            continue
        node = _parse_event_value(event, anchors)
        if not collection_stack:
            children.append(node)
        elif isinstance(node, str):
            collection_stack[-1].append(node)
        if isinstance(event, yaml.CollectionStartEvent):
            collection_stack.append(
                node if isinstance(event, yaml.SequenceStartEvent) else []
            )
    return children


def _parse_event_value(event: yaml.NodeEvent, anchors: dict) -> Field | None:
    """Return a scalar's text, an alias's resolved value, or a new list for a collection's items."""
    if isinstance(event, yaml.AliasEvent):
        if event.anchor not in anchors:
            raise yaml.YAMLError(f"Undefined alias {event.anchor}")
        return anchors[event.anchor]
    node = []
    if isinstance(event, yaml.ScalarEvent):
        is_null = (
            event.value in _NULL_LITERALS
            if event.implicit[0]
            else str(event.tag).endswith(":null")
        )
        node = None if is_null else event.value
    if event.anchor:
        anchors[event.anchor] = node
    return node
