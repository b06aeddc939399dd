"""Deterministic surrogate keys that are stable across runs and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout of a version 8 (custom) UUID in RFC 9562, filled with 120 bits of a digest.
_DIGEST_GROUPS_PATTERN = r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*"
_UUID_REPLACEMENT = "$1-$2-8$3-8$4-$5"


def surrogate_key(entity: str, *natural_key: str) -> Column:
    """Return a UUID derived only from the entity type and its natural key columns.

    A fact row can therefore compute its parent's key without a join, and keys are stable across reloads.
    Each part is length-prefixed before hashing, so ('ab', 'c'), ('a', 'bc') and nulls produce distinct keys.
    """
    key_values = [F.col(name).cast("string") for name in natural_key]
    parts = [F.concat_ws(":", F.octet_length(value), value) for value in key_values]
    digest = F.sha2(F.concat_ws("|", F.lit(entity), *parts), 256)
    # The digest is never null. Marking it non-nullable stops joins from pushing a copy of the hash into the scan.
    return F.regexp_replace(
        F.coalesce(digest, F.lit("")), _DIGEST_GROUPS_PATTERN, _UUID_REPLACEMENT
    )
