"""Parse raw records into typed columns from a list of field definitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, lit, struct, when

from tallyshed.functions import parse
from tallyshed.operators.projection import ProjectionSteps, with_steps


@dataclass(frozen=True)
class Field:
    """Mapping from a source field to a target column.

    Attributes:
        key: the field's name in the source files.
        column: the target column name.
        parser: returns null for malformed text. If omitted, the text is kept unchanged.
        default: replaces a missing or nil field, but never an empty or malformed one.
        empty_is_null: whether an empty string is treated as null rather than a parse error.
    """

    key: str
    column: str
    parser: Callable[[Column], Column] | None = None
    default: object = None
    empty_is_null: bool = False

    @property
    def reason(self) -> str:
        """The rejection reason reported when this field fails to parse."""
        return "bad_date" if self.parser is parse.us_date else "bad_number"


def conform(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace each field's string column with its parsed value and add a `faults` column.

    `faults` is null for a valid record. Otherwise it lists every field that is present but fails
    to parse, in field order, as (field_no, field_name, raw_value, reason).
    """
    return with_steps(records, _build_parse_steps(tuple(fields))).select(
        *records.columns, "faults"
    )


@cache
def _build_parse_steps(fields: tuple[Field, ...]) -> ProjectionSteps:
    typed_fields = [
        (field_no, field) for field_no, field in enumerate(fields, 1) if field.parser
    ]
    parsed = {
        f"_parsed_{field_no}": field.parser(col(field.column))
        for field_no, field in typed_fields
    }

    values = {field.column: col(field.column) for field in fields}
    checks, errors = [], []
    for field_no, field in typed_fields:
        raw = values[field.column]
        value = col(f"_parsed_{field_no}")
        parse_failed = (
            raw != "" if field.empty_is_null else raw.isNotNull()
        ) & value.isNull()
        error = struct(
            lit(field_no), lit(field.key), raw.alias("raw"), lit(field.reason)
        )
        values[field.column] = value
        checks.append(parse_failed)
        errors.append(when(parse_failed, error))

    for field in fields:
        if field.default is not None:
            default_if_null = when(isnull(field.column), field.default)
            values[field.column] = default_if_null.otherwise(values[field.column])

    error_array = (
        when(reduce(or_, checks), array_compact(array(*errors)))
        if typed_fields
        else lit(None)
    )
    error_schema = "array<struct<field_no:bigint,field_name:string,raw_value:string,reason:string>>"
    return parsed, {**values, "faults": error_array.cast(error_schema)}
