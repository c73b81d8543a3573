"""Local variables for column expressions.

An expression is copied wherever it is used, and a copy inside an array function is evaluated for every
element. As the start value of a fold over no elements, it is evaluated once and handed to the fold's final
step under a name.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENTITY_LAMBDA = "(value, ignored) -> value"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` evaluated once."""
    return F.aggregate(F.expr("array()"), value, lambda unchanged, _: unchanged, body)


def sql_string_literal(text: str) -> str:
    """SQL for a string constant."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_let(body: str, **values: str) -> str:
    """SQL for `body`, in which each of `values` is known by its name. Later values may use earlier ones."""
    for name, value in reversed(values.items()):
        body = f"aggregate(array(), {value}, {_IDENTITY_LAMBDA}, {name} -> {body})"
    return body


def expr_with_bindings(body: str, **columns: Column) -> Column:
    """The SQL expression `body`, in which each of `columns` is known by its name."""
    packed = F.struct(*(column.alias(name) for name, column in columns.items()))
    unpacking = sql_let(body, **{name: f"packed.{name}" for name in columns})
    return F.call_function(
        "aggregate",
        F.expr("array()"),
        packed,
        F.expr(_IDENTITY_LAMBDA),
        F.expr(f"packed -> {unpacking}"),
    )
