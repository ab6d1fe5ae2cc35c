"""Missing-value tokens of the zone lookup file.

The lookup was historically read with pandas defaults, which turn these exact
texts into NULL.  Anything else (``Unknown``, letter case, trailing blanks) is
kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas' default NA strings for read_csv, plus the empty field.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]


def missing_to_null(c: str | Column) -> Column:
    """NULL when the text equals a missing-value token exactly, else the text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(MISSING_TOKENS), col)
