"""String functions for vehicle ids and model descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optcost.functions.util import as_column

# White space removed around a vehicle id: the characters Python's str.strip()
# removes, i.e. U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x0009, 0x000D + 1),
        *range(0x001C, 0x0020 + 1),
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200A + 1),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

_WHITESPACE_CHARS = list(WHITESPACE)

# The placeholder id that marks a sales line without a usable vehicle.
INVALID_ID = "unknown"

# A model code inside free text: capital letters followed by three digits.
MODEL_CODE_PATTERN = "[A-Z]+[0-9]{3}"


def normalize_id(col: Column | str) -> Column:
    """Strip surrounding white space (see ``WHITESPACE``), then lower-case.

    Inner white space is kept, null stays null and a blank id becomes ''.
    The result is idempotent: normalizing twice equals normalizing once.
    Most ids need no trimming, so the trim only runs when the first or last
    character is white space; that check is two one-character lookups,
    far cheaper than trimming a set of multi-byte characters.
    """
    c = as_column(col)
    padded = F.substring(c, 1, 1).isin(_WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(_WHITESPACE_CHARS)
    return F.lower(F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c))


def model_code_match(col: Column | str, pattern: str = MODEL_CODE_PATTERN) -> Column:
    """Leftmost substring matching ``pattern``; null when nothing matches or input is null.

    ``regexp_substr`` returns null on no match, unlike ``regexp_extract``
    which returns '' and would defeat a fallback built with ``coalesce``.
    """
    return F.regexp_substr(as_column(col), F.lit(pattern))


def model_code(col: Column | str, pattern: str = MODEL_CODE_PATTERN) -> Column:
    """Model code of a free-text description: the first match, else the text itself."""
    c = as_column(col)
    return F.coalesce(model_code_match(c, pattern), c)
