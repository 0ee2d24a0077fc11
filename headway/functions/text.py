"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a string."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")
