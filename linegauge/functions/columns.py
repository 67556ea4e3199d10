"""Build columns from SQL expression strings.

Long lists of aggregates and conditions are written as SQL because a SQL expression takes one
JVM call, while the same expression built from Python operators takes dozens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
