"""Strict parsing of JSON objects into members with their exact text.

Spark's own JSON functions are lenient where a change stream needs strictness
(``from_json`` and ``try_parse_json`` accept trailing text, ``from_json`` accepts single
quotes) and they re-render numbers (``12.50`` becomes ``12.5``, 20-digit decimals become
doubles). Dimension cells must keep a number exactly as the source database wrote it, so
this module parses each text once, in a UDF over Arrow batches, with the standard
library's strict parser and number hooks that keep the original digits. Everything after
the parse runs as built-in Spark expressions over the members it returns.

A member is ``struct<name, kind, text>``; ``kind`` is one of string, number, boolean,
null, object or array, and ``text`` is the raw string, the number as written, ``true`` or
``false``, NULL for null, or compact JSON for objects and arrays.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code inside the UDF itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])
MEMBERS = T.ArrayType(MEMBER)

_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")

#: Texts whose parsed objects are in memory at one time.
ROWS_AT_ONCE = 1_000

KINDS = ("string", "number", "boolean", "null", "object", "array")


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(_name: str):
    raise ValueError("NaN and Infinity are not JSON")


def loads_exact(text: str):
    """Parse strict JSON; numbers come back as their original text."""
    return json.loads(text, parse_int=_Number, parse_float=_Number,
                      parse_constant=_reject_constant)


def _quote(s: str) -> str:
    return json.dumps(s, ensure_ascii=False)


def dumps_compact(value) -> str:
    """Compact JSON text, numbers written exactly as they were read."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return _quote(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "{" + ",".join(_quote(k) + ":" + dumps_compact(v) for k, v in value.items()) + "}"
    return "[" + ",".join(dumps_compact(v) for v in value) + "]"


def describe(value) -> tuple[str, str | None]:
    """(kind, text) of one parsed JSON value."""
    if isinstance(value, _Number):
        return "number", str(value)
    if isinstance(value, str):
        return "string", value
    if isinstance(value, bool):
        return "boolean", "true" if value else "false"
    if value is None:
        return "null", None
    if isinstance(value, dict):
        return "object", dumps_compact(value)
    return "array", dumps_compact(value)


def members_of(obj: dict) -> list[dict]:
    return [{"name": k, "kind": kind, "text": text}
            for k, (kind, text) in ((k, describe(v)) for k, v in obj.items())]


def _scrub(value):
    """Replace lone surrogates (from escapes like \\ud800) that UTF-8 cannot carry."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, str):
        return value.encode("utf-8", "replace").decode("utf-8")
    if isinstance(value, dict):
        return {_scrub(k): _scrub(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_scrub(v) for v in value]
    return value


def _result_type(scalars: Sequence[str], objects: Sequence[str]) -> T.StructType:
    fields = [T.StructField("is_object", T.BooleanType())]
    for name in scalars:
        fields.append(T.StructField(name, MEMBER))
    for name in objects:
        fields.append(T.StructField(name, MEMBERS))
    return T.StructType(fields)


def _object_of(text: str | None) -> dict | None:
    """The JSON object that ``text`` is, or None."""
    if text is None:
        return None
    try:
        obj = loads_exact(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    return _scrub(obj) if _SURROGATE_ESCAPE.search(text) else obj


class _Members:
    """Members collected as three flat lists, which take a fraction of the memory of a dict per member."""

    def __init__(self):
        self.names, self.kinds, self.texts = [], [], []

    def add(self, name: str | None = None, kind: str | None = None, text: str | None = None) -> None:
        """One member; without a name, a missing one."""
        self.names.append(name)
        self.kinds.append(kind)
        self.texts.append(text)

    def array(self) -> pa.StructArray:
        names = pa.array(self.names, pa.string())
        return pa.StructArray.from_arrays([names, pa.array(self.kinds, pa.string()), pa.array(self.texts, pa.string())],
                                          ["name", "kind", "text"], mask=names.is_null())


def _parsed(texts: list, scalars: Sequence[str], objects: Sequence[str]) -> pa.StructArray:
    is_object = []
    single = {n: _Members() for n in scalars}
    inside = {n: _Members() for n in objects}
    offsets = {n: [] for n in objects}
    for text in texts:
        obj = _object_of(text)
        is_object.append(None if text is None else obj is not None)
        obj = obj or {}
        for name, found in single.items():
            found.add(*(name, *describe(obj[name])) if name in obj else ())
        for name, found in inside.items():
            members = obj.get(name)
            there = isinstance(members, dict)
            offsets[name].append(len(found.names) if there else None)
            if there:
                for member in members_of(members):
                    found.add(**member)
    lists = [pa.ListArray.from_arrays(pa.array([*offsets[n], len(found.names)], pa.int32()), found.array()) for n, found in inside.items()]
    return pa.StructArray.from_arrays([pa.array(is_object, pa.bool_()), *[found.array() for found in single.values()], *lists],
                                      ["is_object", *scalars, *objects])


def parsed_pieces(batches: Iterable[pa.Array], scalars: Sequence[str], objects: Sequence[str]) -> Iterator[pa.StructArray]:
    """The parsed texts of all batches in order, in pieces of at most ``ROWS_AT_ONCE``."""
    for texts in batches:
        for start in range(0, len(texts), ROWS_AT_ONCE):
            yield _parsed(texts.slice(start, ROWS_AT_ONCE).to_pylist(), scalars, objects)


def json_object_parser(scalars: Iterable[str] = (), objects: Iterable[str] = ()):
    """Build a column function that parses JSON-object text strictly.

    The result struct has ``is_object`` (NULL for NULL input), one member struct per name
    in ``scalars`` (NULL when absent) and one member list per name in ``objects`` (NULL
    when absent or not an object). Other members are not rendered, which keeps the
    per-record work to the parse and the members asked for.
    """
    scalars = tuple(scalars)
    objects = tuple(objects)

    @F.arrow_udf(_result_type(scalars, objects))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parsed_pieces(batches, scalars, objects)

    # Marked non-deterministic only so the optimizer never copies the parse into pushed-down
    # filters: each record is parsed exactly once per plan.
    parse_once = parse.asNondeterministic()

    def apply(text: Column | str) -> Column:
        return parse_once(F.col(text) if isinstance(text, str) else text)

    return apply


def cell_text(member: Column) -> Column:
    """Text stored in a dimension cell for one member: the empty string becomes NULL."""
    return F.when((member["kind"] == "string") & (member["text"] == ""), F.lit(None)) \
        .otherwise(member["text"])


def members_to_map(members: Column, keep: Column | None = None) -> Column:
    """Map from member name to cell text, optionally keeping only listed names."""
    chosen = members if keep is None else F.filter(members, lambda m: F.array_contains(keep, m["name"]))
    return F.map_from_entries(F.transform(chosen, lambda m: F.struct(m["name"], cell_text(m))))

