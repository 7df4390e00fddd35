"""Scalar column expressions: id normalization, model-code matching, costing arithmetic.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage codegen on the JVM with no Python in the loop.
"""

from optcost.functions.numeric import cost_fallback, missing_to_null, profit, zero_cost_for_free
from optcost.functions.text import (
    INVALID_ID,
    MODEL_CODE_PATTERN,
    WHITESPACE,
    model_code,
    model_code_match,
    normalize_id,
)

__all__ = [
    "INVALID_ID",
    "MODEL_CODE_PATTERN",
    "WHITESPACE",
    "cost_fallback",
    "missing_to_null",
    "model_code",
    "model_code_match",
    "normalize_id",
    "profit",
    "zero_cost_for_free",
]
