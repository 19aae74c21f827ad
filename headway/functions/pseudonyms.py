"""HMAC-based pseudonyms that cannot be re-identified or recomputed without the secret."""

import hashlib
import logging
import os
import secrets
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat, sha2, unhex

from headway.errors import InputError
from headway.sources.small import create_small_df

log = logging.getLogger(__name__)

SECRET_VARIABLE = "HEADWAY_PSEUDONYM_SECRET"

# SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonym(spark: SparkSession, column: str, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a column cast to string.

    The key is passed through a scalar subquery, as a literal would leak into plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_bytes = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        padded_key = create_small_df(spark, [(padded_bytes,)], "key BINARY").scalar()
        return sha2(concat(padded_key, message), 256)

    inner_digest = hash_with_key(_INNER_PAD, col(column).cast("string").cast("binary"))
    return hash_with_key(_OUTER_PAD, unhex(inner_digest))


def get_pseudonym_secret(required: bool) -> str:
    """Read the secret from the environment.

    If it is unset, raise ``InputError`` when ``required``, or else use a random per-process secret.
    """
    if secret := os.environ.get(SECRET_VARIABLE):
        return secret
    if required:
        raise InputError(f"give a secret, or set {SECRET_VARIABLE}")
    return _get_ephemeral_secret()


@cache
def _get_ephemeral_secret() -> str:
    log.warning(
        "%s is not set: these pseudonyms cannot be reproduced later", SECRET_VARIABLE
    )
    return secrets.token_hex(32)
