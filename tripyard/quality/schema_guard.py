"""Validate a table's column names and types against its declared schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaDifference(NamedTuple):
    """A column-level schema mismatch: `missing`, `unexpected` or `wrong_type`."""

    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""

    def __init__(self, problems: list[SchemaDifference]):
        super().__init__(
            "; ".join(f"{diff.column_name}: {diff.problem}" for diff in problems)
        )
        self.problems = problems


def diff_schemas(
    actual_schema: StructType, expected_schema: StructType
) -> list[SchemaDifference]:
    """Return all differences in column names and types, ignoring column order and nullability."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    problems = []
    for name in expected_types | actual_types:
        expected_type = expected_types.get(name)
        actual_type = actual_types.get(name)
        if expected_type != actual_type:
            problem = (
                "missing"
                if not actual_type
                else "unexpected" if not expected_type else "wrong_type"
            )
            problems.append(SchemaDifference(name, problem, expected_type, actual_type))
    return problems


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatchError` if `df` does not match `expected_schema`. No data is read."""
    if problems := diff_schemas(df.schema, expected_schema):
        raise SchemaMismatchError(problems)
