"""Cast strings to a field's declared type and classify conversion errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, trim, when
from pyspark.sql.types import BooleanType, IntegerType

from musterbook.schema import Field

# ASCII digits with an optional sign and surrounding spaces. Stricter than a plain cast.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def try_cast_field(raw_value: Column, field: Field) -> Column:
    """Cast ``raw_value`` to the field's type, or null on failure. Text is never truncated."""
    if field.is_text:
        return raw_value
    if isinstance(field.data_type, IntegerType):
        return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast("int"))
    if isinstance(field.data_type, BooleanType):
        return when(trim(raw_value) == "1", True).when(trim(raw_value) == "0", False)
    return raw_value.try_cast(field.data_type)


def conversion_error_code(raw_value: Column, field: Field) -> Column:
    """Return an error code if a non-null ``raw_value`` is invalid for the field, otherwise null."""
    if field.is_text:
        return when(length(raw_value) > field.max_length, "too_long")
    if isinstance(field.data_type, IntegerType):
        error_code = when(raw_value.rlike(_INTEGER_PATTERN), "out_of_range").otherwise(
            "not_integer"
        )
    elif isinstance(field.data_type, BooleanType):
        error_code = lit("not_flag")
    else:
        error_code = lit(f"not_{field.data_type.typeName()}")
    return when(
        raw_value.isNotNull() & try_cast_field(raw_value, field).isNull(), error_code
    )
