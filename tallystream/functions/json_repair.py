"""Split lines containing multiple JSON values and repair two common producer errors.

Spark can't detect the boundaries between concatenated JSON values, so this runs as a Python UDF, on rejected
lines only. The module is pickled by value for the executors.
"""

import json
import re
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_PATTERN = re.compile("[ \t\r\n]*")
_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")


class _RawNumber(str):
    """A JSON number stored as its original text to avoid precision loss."""


def repair_json_records(line: Column, max_seconds: Decimal) -> Column:
    """Split a line containing a single JSON array, or only JSON objects, into an array of repaired JSON strings.

    Numeric strings in ``timestamp`` or ``amount`` are unquoted, and a timestamp above ``max_seconds`` is then
    converted from milliseconds to seconds. Nested values become null. Any other line yields an empty array.
    """

    @F.arrow_udf("array<string>")
    def split(lines: pa.Array) -> pa.Array:
        records = [
            [_repair_record(rec, max_seconds) for rec in _parse_records(text or "")]
            for text in lines.to_pylist()
        ]
        return pa.array(records, pa.list_(pa.string()))

    return split(line)


def _parse_records(line: str) -> list:
    # ``int`` rejects NaN and Infinity, which Python's parser would otherwise accept.
    decoder = json.JSONDecoder(
        parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=int
    )
    values, pos = [], 0
    try:
        while (pos := _WHITESPACE_PATTERN.match(line, pos).end()) < len(line):
            value, pos = decoder.raw_decode(line, pos)
            values.append(value)
    except (ValueError, RecursionError):
        return []
    if len(values) == 1 and isinstance(values[0], list):
        return values[0]
    return values if all(isinstance(value, dict) for value in values) else []


def _repair_record(record: object, max_seconds: Decimal) -> str:
    if not isinstance(record, dict):
        return "null"
    fields = []
    for key, value in record.items():
        if (
            key in ("timestamp", "amount")
            and isinstance(value, str)
            and _NUMBER_PATTERN.fullmatch(value)
        ):
            value = (
                _normalize_to_seconds(value, max_seconds)
                if key == "timestamp"
                else value
            )
        elif not isinstance(value, _RawNumber):
            value = json.dumps(value if isinstance(value, str) else None)
        fields.append(f"{json.dumps(key)}:{value}")
    return "{" + ",".join(fields) + "}"


def _normalize_to_seconds(timestamp: str, max_seconds: Decimal) -> str:
    if not 0 < float(timestamp) < float("inf") or Decimal(timestamp) <= max_seconds:
        return timestamp
    sign, digits, exponent = Decimal(timestamp).as_tuple()
    return format(Decimal((sign, digits, exponent - 3)), "f")
