"""Safe casts for cleaned strings. Invalid input returns null instead of raising, regardless of ANSI mode.

Each cast validates the format first, because Spark's built-in casts also accept non-ASCII digits, bare years
and dates with trailing characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlake.functions.names import quoted

AMOUNT_TYPE = "decimal(18,2)"
TOTAL = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"


def as_amount(name: str, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a decimal with an optional sign, decimal point and exponent, rounding half away from zero."""
    col = quoted(name)
    # Check the magnitude of scientific notation as a double first: rescaling 1e-999999999 as a decimal would hang.
    return F.expr(rf"""CASE
            WHEN {col} RLIKE r'\A\s*+{_NUMBER_PATTERN}\s*+\z' THEN try_cast({col} AS {decimal_type})
            WHEN {col} RLIKE r'\A\s*+{_NUMBER_PATTERN}[eE][+-]?\d++\s*+\z' THEN CASE
                WHEN abs(try_cast({col} AS DOUBLE)) < 1E-40 THEN CAST(0 AS {decimal_type})
                WHEN abs(try_cast({col} AS DOUBLE)) < 1E40 THEN try_cast({col} AS {decimal_type}) END
            END""")


def as_int(name: str) -> Column:
    """Parse a 32-bit integer, truncating toward zero, so ``-12.7`` becomes -12."""
    col = quoted(name)
    return F.expr(rf"""CASE
            WHEN {col} RLIKE r'\A\s*+[+-]?+\d++\.?+\d*+\s*+\z' THEN try_cast(substring_index({col}, '.', 1) AS INT)
            WHEN {col} RLIKE r'\A\s*+[+-]?+\.\d++\s*+\z' THEN 0
            END""")


def as_date(name: str) -> Column:
    """Parse a valid date (year 1 or later) in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    col = quoted(name)
    return F.expr(rf"""try_cast(CASE
            WHEN {col} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN {col}
            WHEN {col} RLIKE r'\A\d\d/\d\d/(?!0000)\d\d\d\d\z'
                THEN concat_ws('-', substr({col}, 7, 4), substr({col}, 4, 2), substr({col}, 1, 2))
            END AS DATE)""")
