"""Name ordering in Unicode root collation.

Team names are compared the way people read them ('Ajax' before 'AZ'), not by code point. The
collation only changes comparisons and sort order; stored names keep their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_COLLATION = "UNICODE"


def collated(col: Column | str) -> Column:
    """The column viewed under Unicode root collation, for comparisons and sorts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, ROOT_COLLATION)


def sorts_before(left: Column | str, right: Column | str) -> Column:
    """``left < right`` in root collation; NULL when either side is NULL."""
    return collated(left) < collated(right)
