"""Hashed surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL field inside a surrogate key, kept so that keys
# stay compatible with keys made elsewhere.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(cols: Sequence[Column], legacy_null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; a NULL field
    becomes the placeholder (or the empty string in the legacy form)."""
    filler = F.lit("" if legacy_null_as_empty else NULL_PLACEHOLDER)
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast(T.StringType()), filler) for c in cols]))
