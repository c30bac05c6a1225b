"""Hash expressions for masking sensitive text. Null and empty strings return null."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# HMAC (RFC 2104) over SHA-256: the block size in bytes and the two padding bytes.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

# Matches a padded key as it appears in query plan output.
PADDED_KEY_PATTERN = f"[0-9A-F]{{{2 * _BLOCK_BYTES}}}"


def sha256_or_null(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of the untrimmed UTF-8 text."""
    return F.when(text != "", F.sha2(text, 256))


def hmac_sha256_or_null(text: Column, secret: bytes) -> Column:
    """Return the lowercase hex HMAC-SHA-256 of the untrimmed UTF-8 text.

    Spark has no HMAC function, but HMAC is two nested hashes with padded keys. Padding the key on
    the driver means only built-in functions run per row.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0")))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
    return F.when(text != "", F.sha2(F.concat(outer_key, inner_digest), 256))
