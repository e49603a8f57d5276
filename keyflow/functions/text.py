"""Text tokenising with the split rules of the word-counting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and split it on U+0020 only.

    Leading and inner empty tokens are kept as ``""``; trailing ones are dropped,
    so an empty line gives ``[""]`` and a line of only spaces gives ``[]``. Tabs,
    newlines and punctuation stay inside words. Lower-casing is the
    locale-independent Unicode mapping of the JVM.
    """
    lowered = F.lower(text)
    # rtrim with an explicit set removes trailing U+0020 only.
    trimmed = F.rtrim(lowered, F.lit(" "))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(F.length(text) == 0, F.array(F.lit("")))
        .when(F.length(trimmed) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
