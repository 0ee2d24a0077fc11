"""Adding an operator's results beside whatever columns its input has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as an expression, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def other_columns(docs: DataFrame, names: list[str]) -> list[str]:
    """The input's columns that do not clash with ``names``, in any case of letters."""
    taken = {n.lower() for n in names}
    return [c for c in docs.columns if c.lower() not in taken]


def with_results(docs: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the fields ``names`` of a struct column; input columns of these names are replaced."""
    held = "_result"
    while held in docs.columns:
        held += "_"
    kept = [quoted(c) for c in other_columns(docs, names)]
    return docs.select(*kept, result.alias(held)).select(*kept, *[F.col(held)[n].alias(n) for n in names])
