"""Surrogate keys.

A key is the lower-case hex MD5 of the key fields as text joined by `-`.
A NULL field is replaced by a fixed marker first, so that (NULL, 'a') and
('a', NULL) differ and the key itself is never NULL.  The marker text is
part of the key definition and must not change, or every stored key would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL key field; fixed so keys match earlier loads.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARKER))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def item_key(url_col="source_url", hash_col="data_hash") -> Column:
    """Key of one stored item version: the key of the key of URL and hash."""
    return surrogate_key(surrogate_key(url_col, hash_col))
