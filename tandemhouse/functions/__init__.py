"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside the JVM and stays within whole-stage codegen.
"""

from tandemhouse.functions.dates import OPEN_DATE, local_date, days_before
from tandemhouse.functions.text import (
    language_items,
    normalize_space,
    null_if_empty,
    strip_outer,
)
from tandemhouse.functions.parsing import parse_last_login, parse_user_id

__all__ = [
    "OPEN_DATE",
    "days_before",
    "language_items",
    "local_date",
    "normalize_space",
    "null_if_empty",
    "parse_last_login",
    "parse_user_id",
    "strip_outer",
]
