"""Hashed surrogate keys."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tutormart.domain import UNKNOWN_CONVERSATION, UNKNOWN_MODEL, UNKNOWN_USER


def key_of(natural_key: str) -> str:
    """Hash a single natural key in Python, matching the output of ``surrogate_key``."""
    return hashlib.md5(natural_key.encode(), usedforsecurity=False).hexdigest()


UNKNOWN_USER_SK = key_of(UNKNOWN_USER)
UNKNOWN_CONVERSATION_SK = key_of(UNKNOWN_CONVERSATION)
UNKNOWN_MODEL_SK = key_of(UNKNOWN_MODEL)


def surrogate_key(*parts: str | Column, unknown: str | None = None) -> Column:
    """Return the lowercase hex MD5 of the parts, cast to strings and joined by ``' - '``.

    If any part is null, return the key of the ``unknown`` member, or null if none is given.
    """
    key_string, *remaining_parts = [
        (F.expr(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    for part in remaining_parts:
        key_string = F.concat(key_string, F.lit(" - "), part)
    return F.md5(
        key_string if unknown is None else F.coalesce(key_string, F.lit(unknown))
    )
