"""Column expressions shared by the sources, operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside the JVM next to the scan.
"""

from segtree.functions.text import (
    csv_field_count,
    csv_fields,
    finite_double,
    is_finite_double_text,
    strip_ws,
)
from segtree.functions.vectors import nearest_center, squared_distance

__all__ = [
    "csv_field_count",
    "csv_fields",
    "finite_double",
    "is_finite_double_text",
    "nearest_center",
    "squared_distance",
    "strip_ws",
]
