"""Extract links from wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def link_targets(text: Column | str) -> Column:
    """Extract the distinct linked titles, without labels or section anchors."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_LINK_PATTERN), 1))
