"""NULL fallbacks across columns of different types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.numbers import full_number_text


def mixed_fallback(numbers: list[Column | str], texts: list[Column | str]) -> Column:
    """The first non-NULL value of ``numbers`` then ``texts``, as text.

    ``coalesce`` needs one type, and with ANSI semantics a number and a string do not
    widen to each other.  Each number is written as a plain decimal, so an integer fallback
    after a double column reads '42.0' and a large one has no exponent; the text columns
    follow unchanged.
    """
    return F.coalesce(*[full_number_text(c) for c in numbers], *[F.col(c) if isinstance(c, str) else c for c in texts])
