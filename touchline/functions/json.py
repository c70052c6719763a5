"""Typed access to feed records held as VARIANT.

A record is parsed once with ``parse_json``. ``variant_get(v, path, 'variant')`` is SQL NULL only
when the key is absent, while an explicit JSON ``null`` is a variant null; the feeds give the two
different meanings (an absent count is 0, a null count stays NULL), so every field goes through
these helpers rather than a struct schema, which would merge them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text in UTC: 'Z' or a zero offset, optional seconds and fraction.
UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]00:?00)$"


@dataclass(frozen=True)
class Field:
    """One JSON path of a feed record and the rules a strict load applies to it.

    kind is 'int' (JSON integer that fits ``sql_type``), 'str' (JSON string) or 'utc' (UTC
    timestamp text). ``required`` paths must be present; ``nullable`` False rejects a JSON null;
    ``limit`` caps text length in characters.
    """

    path: str
    column: str
    kind: str
    sql_type: str = "string"
    required: bool = True
    nullable: bool = True
    limit: int | None = None
    absent_is_zero: bool = False


def node(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the path is absent."""
    return F.variant_get(v, f"$.{path}", "variant")


def json_type(n: Column) -> Column:
    """Spark's name for the JSON type of a variant value: BIGINT, STRING, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(n)


def text_of(n: Column) -> Column:
    return F.try_variant_get(n, "$", "string")


def _utc_value(text: Column) -> Column:
    local = F.regexp_replace(text, r"(Z|[+-]00:?00)$", "")
    local = F.regexp_replace(local, r"(\.\d{6})\d+$", "$1")  # cut to microseconds
    return local.try_cast("timestamp_ntz")


def value(field: Field, n: Column, text: Column | None = None) -> Column:
    """The typed value of a field; NULL for an absent key or JSON null (0 for absent counts)."""
    if field.kind == "utc":
        return _utc_value(text_of(n) if text is None else text)
    if field.absent_is_zero:
        return count_value(n, field.sql_type)
    return F.try_variant_get(n, "$", field.sql_type)


def violation(field: Field, n: Column, jtype: Column, text: Column, typed: Column) -> Column:
    """The reason code this field gives, or NULL when it passes.

    ``jtype``, ``text`` and ``typed`` are the field's JSON type, text and typed value, computed
    once beforehand. Codes are 'absent:P', 'null:P', 'type:P' and 'length:P' for path P.
    """
    is_string = jtype == F.lit("STRING")
    if field.kind == "int":
        wrong_type = ~((jtype == F.lit("BIGINT")) & typed.isNotNull())
    elif field.kind == "str":
        wrong_type = ~is_string
    else:
        wrong_type = ~is_string | ~text.rlike(UTC_TIMESTAMP_PATTERN) | typed.isNull()
    code = F.when(n.isNull(), F.lit(f"absent:{field.path}") if field.required else F.lit(None))
    code = code.when(jtype == F.lit("VOID"), F.lit(None) if field.nullable else F.lit(f"null:{field.path}"))
    code = code.when(wrong_type, F.lit(f"type:{field.path}"))
    if field.limit is not None:
        code = code.when(F.char_length(text) > field.limit, F.lit(f"length:{field.path}"))
    return code


def count_value(n: Column, sql_type: str = "int") -> Column:
    """A count that is 0 when the key is absent and NULL when it holds JSON null."""
    return F.when(n.isNull(), F.lit(0).cast(sql_type)).otherwise(F.try_variant_get(n, "$", sql_type))


def reasons(codes: list[Column]) -> Column:
    """Sorted distinct non-null reason codes, without lambda functions, which Spark would interpret row by row."""
    return F.sort_array(F.array_except(F.array(*codes), F.array(F.lit(None).cast("string"))))
