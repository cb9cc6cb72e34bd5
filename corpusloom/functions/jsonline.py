"""Status of a raw JSON line: does it yield a text record, and why not.

Lines are parsed in Arrow batches by Python's own JSON scanner, once each. It
reads a line of any length, knows text after the value for an error, allows a
key to repeat (the last one counts) and can hand over numbers as written; Spark's
JSON functions differ in each of these. Statuses:

* ``blank``         empty or only white space (no record, not an error)
* ``bad_json``      not valid JSON
* ``not_object``    valid JSON that is not an object
* ``missing_text``  an object without the key ``text``
* ``null_text``     ``text`` is JSON null
* ``bad_type``      ``text`` is a boolean, array or object
* ``ok``            ``text`` is a string (escapes decoded) or a number (its digits as written)

One trailing carriage return is dropped before parsing. Half of a surrogate pair
in a string, which no UTF-8 text can hold, becomes U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusloom.functions.batches import arrow_function

OK = "ok"
NULL_TEXT = "null_text"
BAD_STATUSES = ("bad_json", "not_object", "missing_text", "bad_type")
KEPT_STATUSES = (OK, NULL_TEXT)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_one_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    line = _c(line)
    return F.when(line.endswith(F.lit("\r")), F.left(line, F.char_length(line) - F.lit(1))).otherwise(line)


def blank_line(line: str | Column) -> Column:
    """True for an empty or white-space-only line (after dropping one CR)."""
    return drop_one_cr(line).rlike(r"^\s*$")


def line_record(line: str | Column, field: str = "text") -> Column:
    """Struct ``(status, text)`` for a raw line; ``text`` is null unless status is ok."""
    return _parser(field, lenient=False)(_c(line))


def object_text(line: str | Column, field: str = "text") -> Column:
    """Lenient reading of one line: struct ``(kind, text)``.

    ``kind`` is ``blank``, ``object`` or ``unparsed`` (not JSON, or JSON
    that is not an object). For objects, ``text`` is the field's value as a
    string (numbers as written, other values as JSON), null when missing or null.
    """
    read = _parser(field, lenient=True)(_c(line))
    kind = (F.when(read["status"] == "blank", F.lit("blank"))
            .when(read["status"].isin("bad_json", "not_object"), F.lit("unparsed")).otherwise(F.lit("object")))
    return F.struct(kind.alias("kind"), read["text"].alias("text"))


def record_fields(line: str | Column, fields: list[str]) -> Column:
    """Struct of a JSON object's ``fields`` as strings: numbers as written, arrays and objects as JSON.

    A field that is missing or null is null, and so are all fields of a blank
    line. A line that is not a JSON object fails the job with what it begins with.
    """
    return _reader(fields, "strict")(_c(line))


def _parser(field: str, lenient: bool):
    """Arrow function from lines to ``(status, text)``; ``lenient`` gives the text of bad_type lines too."""
    return _reader([field], "lenient" if lenient else "typed")


def _reader(fields: list[str], mode: str):
    """Arrow function from lines to ``(status, text)`` of one field, or to all fields if ``mode`` is strict.

    Everything that it uses is inside it, so workers need no copy of this package.
    """
    import json

    import pyarrow as pa

    class Digits(str):
        """A number as written."""

    def reject(name: str):
        raise ValueError(f"{name} is not JSON")

    def whole(text: str) -> str:
        return str(text) if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def written(value) -> str:
        """A parsed value as compact JSON, its numbers as they were."""
        if isinstance(value, Digits):
            return str(value)
        if isinstance(value, list):
            return f"[{','.join(map(written, value))}]"
        if isinstance(value, dict):
            return f"{{{','.join(f'{written(k)}:{written(v)}' for k, v in value.items())}}}"
        return json.dumps(whole(value) if isinstance(value, str) else value, ensure_ascii=False)

    def as_text(value) -> str | None:
        return None if value is None else whole(value) if isinstance(value, str) else written(value)

    def record_of(line: str | None, scan: Callable[[str], object]) -> tuple[str, dict | None]:
        line = (line or "").removesuffix("\r")
        if not line.strip(" \t\n\r\x0b\x0c"):
            return "blank", None
        try:
            record = scan(line)
        except (ValueError, RecursionError):
            return "bad_json", None
        return ("object", record) if isinstance(record, dict) else ("not_object", None)

    def status_and_text(line: str | None, scan: Callable[[str], object]) -> tuple[str, str | None]:
        status, record = record_of(line, scan)
        if record is None:
            return status, None
        if fields[0] not in record:
            return "missing_text", None
        text = record[fields[0]]
        if text is None:
            return "null_text", None
        if isinstance(text, str):
            return "ok", whole(text)
        try:
            return "bad_type", written(text) if mode == "lenient" else None
        except RecursionError:
            return "bad_json", None

    def all_fields(line: str | None, scan: Callable[[str], object]) -> tuple[str | None, ...]:
        status, record = record_of(line, scan)
        if record is None and status != "blank":
            raise ValueError(f"not a JSON object ({status}): {line[:80]!r}")
        return tuple(as_text((record or {}).get(f)) for f in fields)

    names, read = (fields, all_fields) if mode == "strict" else (["status", "text"], status_and_text)

    def parse(lines: pa.Array) -> pa.Array:
        scan = json.JSONDecoder(parse_int=Digits, parse_float=Digits, parse_constant=reject).decode
        found = list(zip(*(read(line, scan) for line in lines.to_pylist()))) or [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in found], names=names)

    return arrow_function(parse, "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">")
