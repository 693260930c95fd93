"""Key folding: compare texts the way a case-insensitive, padding-blind store collation does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(c: Column | str) -> Column:
    """Upper case with trailing spaces removed.

    Leading spaces, accents and Unicode normal form still distinguish values, so a
    decomposed accent differs from a composed one.  ``upper`` maps per character
    following Unicode, and only U+0020 counts as a trailing space.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col))
