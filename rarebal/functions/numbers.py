"""Text-to-number rules for landed cells.

* Surrounding white space is ignored.
* A number is an optional sign, decimal digits with an optional point, and an optional exponent.
  Java's own forms, such as ``45d`` or ``Infinity``, are not numbers here.
* Integer columns: a decimal number is truncated toward zero (``'67.0'`` is 67, ``'-1.75'`` is -1);
  text that is not a number, NULL, ``''``, NaN and values outside the 32-bit range give NULL.
* Double columns: ``'NaN'`` gives NaN; any other non-number gives NULL.

All rules are plain Spark SQL expressions (``try_cast``), so they work with ANSI mode on or off and
stay inside whole-stage code generation. Spark copies an expression to each place that uses it. So the rules name
the cell as rarely as they can; otherwise a few converted columns make code that the JVM does not compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


# White space that landed cells may carry around their value.
BLANKS = " \t\n\r\x0b\x0c"

# A number or NaN between blanks, which the cast ignores too.
_NUMBER = r"\A[ \t\n\r\x0B\f]*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN])[ \t\n\r\x0B\f]*\z"


def stripped(column: str | Column) -> Column:
    """The cell without surrounding white space."""
    return F.btrim(_col(column).cast("string"), F.lit(BLANKS))


def text_to_double(column: str | Column) -> Column:
    """Double from text; NaN stays NaN, anything unparseable is NULL."""
    c = _col(column).cast("string")
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def text_to_int(column: str | Column) -> Column:
    """Int from text, truncating decimals toward zero; NaN, overflow and non-numbers are NULL."""
    return text_to_double(column).try_cast("int")


def text_to_bigint(column: str | Column) -> Column:
    """Bigint from text: integers exactly, decimals truncated toward zero."""
    return F.coalesce(stripped(column).try_cast("bigint"), text_to_double(column).try_cast("bigint"))


def convert(column: str | Column, type_name: str) -> Column:
    """Convert a text column to ``type_name`` ('int', 'bigint', 'double', 'string', 'timestamp')."""
    if type_name in ("int", "integer"):
        return text_to_int(column)
    if type_name in ("bigint", "long"):
        return text_to_bigint(column)
    if type_name in ("double", "float"):
        return text_to_double(column)
    if type_name == "timestamp":
        return stripped(column).try_cast("timestamp")
    if type_name == "string":
        return _col(column).cast("string")
    raise ValueError(f"unsupported target type {type_name!r}")
