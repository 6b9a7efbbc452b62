"""Strict parsing, canonical serialization and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping

_MAX_DEPTH = 100

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema keyword to the type it applies to and its validation predicate.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items", "anyOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def canonical(value: object) -> str:
    """Serialize to compact JSON with keys sorted by code point and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def walk_values(value: object, depth: int = 0) -> Iterator[object]:
    """Yield a value and all its nested values, depth first."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested too deeply")
    yield value
    if isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from walk_values(child, depth + 1)


def parse(text: str) -> object:
    """Parse JSON text, normalizing integral floats such as 1.0 to integers.

    Raises ValueError for malformed JSON, and for input that parsers handle inconsistently:
    duplicate keys, non-finite numbers, lone surrogates and nesting deeper than 100 levels.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    list(walk_values(value))
    canonical(value).encode()
    return value


def check_schema(schema: Schema) -> None:
    """Raise ValueError if the schema uses a keyword that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - {
        "type",
        "enum",
        "const",
        *_LIMIT_KEYWORDS,
        *_SUBSCHEMA_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def find_violations(
    value: object, schema: Schema, exempt: Callable[[object], bool], path: str = "$"
) -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding the path and keyword of each violation.

    Values matching `exempt` are placeholders for unknown values, and pass any schema but `False`.
    """
    if isinstance(schema, bool) or exempt(value):
        if schema is False:
            yield f"{path}: not allowed"
        return
    types = schema.get("type", list(_JSON_TYPES))
    types = [types] if isinstance(types, str) else types
    if not any(type(value) in _JSON_TYPES[name] for name in types):
        yield f"{path}: type"
    choices = [schema["const"]] if "const" in schema else schema.get("enum")
    if choices is not None and canonical(value) not in map(
        canonical, parse(canonical(choices))
    ):
        yield f"{path}: enum"
    if all(
        any(find_violations(value, subschema, exempt))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, is_valid) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), exempt, f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_violations(
                value[name],
                properties.get(name, additional_schema),
                exempt,
                f"{path}.{name}",
            )
