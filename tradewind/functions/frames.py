"""Strict checks of feed frames, done on the JVM with Spark's VARIANT type.

``from_json`` is lenient (a number read into a string field becomes text), so
frame validation parses each line once with ``try_parse_json`` and inspects
the JSON type of every field with ``schema_of_variant``.

Frame rules: the line is a JSON object with keys ``data`` and ``type``;
``type`` is a string or null; ``data`` is null or an array whose elements are
null or objects; in each element ``c`` is null or an array of strings or
nulls, ``p`` and ``v`` are numbers or null, ``s`` is a string or null and
``t`` is a 64-bit integer or null. Missing trade fields count as null and
unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.schemas import TRADES_DDL
from tradewind.workspace import settings

Result = TypeVar("Result")

NOT_JSON = "not_json"
MISSING_DATA = "missing_data"
MISSING_TYPE = "missing_type"
BAD_TYPE = "bad_type"

# Fast path: the merged JSON schema of a clean frame. Merging the elements of
# ``data`` keeps any type conflict visible (it becomes VARIANT), so a line whose
# schema matches this pattern satisfies every frame rule; other lines take the
# field-by-field check.
_NUM = r"(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)"
_END = r"(?:, |(?=>))"
_TRADE = (
    r"OBJECT<"
    rf"(?:c: (?:ARRAY<(?:STRING|VOID)>|VOID){_END})?"
    rf"(?:p: {_NUM}{_END})?"
    rf"(?:s: (?:STRING|VOID){_END})?"
    rf"(?:t: (?:BIGINT|VOID){_END})?"
    rf"(?:v: {_NUM})?"
    r">"
)
CLEAN_FRAME_SCHEMA = rf"^OBJECT<data: (?:VOID|ARRAY<VOID>|ARRAY<{_TRADE}>), type: (?:STRING|VOID)>$"


def keeping_last_keys(check: Callable[..., Result]) -> Callable[..., Result]:
    """Let ``check``, whose first argument is a table of frames, accept objects that repeat a key: the last one counts.

    Spark decides this by a session setting when the expressions of a DataFrame are resolved.
    """

    @wraps(check)
    def checked(frames: DataFrame, *args, **options) -> Result:
        with settings(frames.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
            return check(frames, *args, **options)

    return checked


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(value) -> Column:
    """The line as a VARIANT, or null unless the whole line is exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows. So the
    line is parsed as the first element of an array whose second element is a
    mark; anything before or after the value moves the mark or breaks the array.
    The mark is a digest of the line, which no line can hold itself.
    """
    line = _c(value)
    mark = F.sha2(line, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(framed, "$[1]", "string") == mark
    return F.when(whole, F.variant_get(framed, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """A field of an object variant; SQL null when the key is missing, a VOID variant for JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def _is_null_or(v: Column, ok: Column) -> Column:
    return v.isNull() | (kind(v) == "VOID") | ok


def _is_number(v: Column) -> Column:
    return kind(v).rlike(r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$")


def _elements(v: Column) -> Column:
    return F.variant_get(v, "$", "array<variant>")


def _trade_ok(e: Column) -> Column:
    c = field(e, "c")
    codes_ok = _is_null_or(
        c,
        kind(c).startswith("ARRAY<")
        & F.forall(_elements(c), lambda x: x.isNull() | kind(x).isin("STRING", "VOID")),
    )
    p, s, t, v = field(e, "p"), field(e, "s"), field(e, "t"), field(e, "v")
    return (
        codes_ok
        & _is_null_or(p, _is_number(p))
        & _is_null_or(s, kind(s) == "STRING")
        & _is_null_or(t, kind(t) == "BIGINT")
        & _is_null_or(v, _is_number(v))
    )


def _element_ok(e: Column) -> Column:
    return e.isNull() | (kind(e) == "VOID") | (kind(e).startswith("OBJECT<") & _trade_ok(e))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def is_complete_json(v: Column) -> Column:
    """True when the line behind ``parse`` is exactly one JSON value (no truncation, no trailing text)."""
    return v.isNotNull()


def reject_reason(value, v: Column | None = None) -> Column:
    """First failing frame rule, or null for an accepted frame."""
    if v is None:
        v = parse(value)
    data = field(v, "data")
    type_ = field(v, "type")
    data_ok = _is_null_or(data, kind(data).startswith("ARRAY<") & F.forall(_elements(data), _element_ok))
    type_ok = _is_null_or(type_, kind(type_) == "STRING")
    return (
        F.when(~(is_object(v)), F.lit(NOT_JSON))
        .when(kind(v).rlike(CLEAN_FRAME_SCHEMA), F.lit(None).cast("string"))
        .when(data.isNull(), F.lit(MISSING_DATA))
        .when(type_.isNull(), F.lit(MISSING_TYPE))
        .when(~(data_ok & type_ok), F.lit(BAD_TYPE))
    )


def envelope_data(v: Column) -> Column:
    """Typed ``data`` array of an accepted frame."""
    return F.variant_get(v, "$.data", TRADES_DDL)


def envelope_type(v: Column) -> Column:
    return F.variant_get(v, "$.type", "string")


def envelope(v: Column) -> Column:
    """Typed ``struct<data, type>`` of an accepted frame."""
    return F.struct(envelope_data(v).alias("data"), envelope_type(v).alias("type"))


def data_array(v: Column) -> Column:
    """Elements of ``data`` as variants when ``data`` is an array, else null."""
    d = field(v, "data")
    return F.when(F.coalesce(kind(d).startswith("ARRAY<"), F.lit(False)), _elements(d))
