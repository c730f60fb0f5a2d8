"""String expressions. Only U+0020 counts as a space; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.labels import first_match

NOT_AVAILABLE = "n/a"


def match_key(key: ColumnOrName) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(key))


def has_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case."""
    return F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: Column | str = NOT_AVAILABLE
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Unknown codes get ``default``."""
    normalized = F.upper(F.trim(code))
    return first_match(
        [(normalized == key.upper(), label) for key, label in labels.items()], default
    )


def standardize(
    value: ColumnOrName, aliases: Mapping[str, str], blank: str = NOT_AVAILABLE
) -> Column:
    """Map a value to its canonical form. Unmapped values are only trimmed."""
    trimmed = F.trim(value)
    return decode(value, aliases, F.when(trimmed != "", trimmed).otherwise(blank))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate first and last name with a space, which is kept even if a name is null."""
    return F.concat(
        F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))
    )


def padded_side(text: ColumnOrName) -> Column:
    """Return which side of ``text`` has spaces: 'leading', 'trailing', 'both', or null if neither."""
    leading = as_column(text).startswith(" ")
    trailing = as_column(text).endswith(" ")
    return first_match(
        [(leading & trailing, "both"), (leading, "leading"), (trailing, "trailing")]
    )
