"""Column functions for trimming strings, parsing numbers and rendering templates."""

import math
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    replace,
    substr,
    when,
)

# Unicode line terminators and horizontal whitespace.
LINE_BREAK_CHARS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"
HORIZONTAL_WHITESPACE = "\t\x1f \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Matches all of the above inside a regex character class. Requires the ``(?U)`` flag.
WHITESPACE_CLASS = r"\s\x1c-\x1f"

_SIMPLE_NUMBER = r"\A-?+[0-9]{1,99}+(?:\.[0-9]*+)?+\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return btrim(text, lit(HORIZONTAL_WHITESPACE + LINE_BREAK_CHARS))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from a string that is assumed to start with it."""
    return substr(text, lit(len(prefix) + 1))


def replace_literal(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``, from left to right."""
    return replace(text, lit(old), lit(new))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, else null. A plain cast also accepts ``5f``, ``nan`` and ``1e999``."""
    number = strip(text).try_cast("double")
    is_finite_decimal = strip(text).rlike(_DECIMAL) & (F.abs(number) < math.inf)
    return when(text.rlike(_SIMPLE_NUMBER), text.try_cast("double")).when(
        is_finite_decimal, number
    )


def format_fixed_point(number: Column, pattern: str) -> Column:
    """Format a number with a ``DecimalFormat`` pattern, using half-even rounding on its exact binary value."""
    # Adding zero normalizes -0.0 to 0.0, so it is not formatted with a minus sign.
    return call_function("format_number", number + 0.0, lit(pattern))


def render_template(template: str, **values: Column | str) -> Column:
    """Substitute each ``{name}`` or ``{name:number pattern}`` from ``values``, defaulting to the column of that name."""
    parts = []
    for literal, name, pattern, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            value = lit(values[name]) if name in values else col(name)
            parts.append(
                format_fixed_point(value, pattern) if pattern else value.cast("string")
            )
    return concat(*parts)
