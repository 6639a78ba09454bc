"""Keyed hashing and masking of PII."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# HMAC-SHA256 block size and pad bytes, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

_UNMASKED_CHARS_PER_END = 2


class SecretKey:
    """An HMAC key that column expressions can use without exposing it in query plans.

    A literal would appear in every query plan and leak into application and event logs. Instead,
    the key material is stored in a single-row DataFrame and referenced through a scalar subquery,
    so plans show only the column name.
    """

    def __init__(self, spark: SparkSession, secret: str | None):
        if not secret:
            raise ValueError("a secret key is required to protect personal data")
        raw_key = secret.encode("utf-8")
        key_block = (
            hashlib.sha256(raw_key).digest() if len(raw_key) > _BLOCK_BYTES else raw_key
        )
        key_block = key_block.ljust(_BLOCK_BYTES, b"\0")
        padded_keys = {
            "inner_pad": [bytes(byte ^ _INNER_PAD for byte in key_block)],
            "outer_pad": [bytes(byte ^ _OUTER_PAD for byte in key_block)],
        }
        self._parts = spark.createDataFrame(pa.table(padded_keys))

    def __repr__(self) -> str:
        return "SecretKey(<hidden>)"

    def hash(self, text: Column) -> Column:
        """Return the lowercase hex HMAC-SHA256 of the UTF-8 text, or null for null input."""
        inner_hash = F.sha2(F.concat(self._part("inner_pad"), text.cast("binary")), 256)
        return F.sha2(F.concat(self._part("outer_pad"), F.unhex(inner_hash)), 256)

    def _part(self, name: str) -> Column:
        return self._parts.select(name).scalar()


def mask(text: Column) -> Column:
    """Mask all but the first and last two characters. Strings of four or fewer are fully masked."""
    length = F.length(text)
    unmasked_len = F.when(
        length > 2 * _UNMASKED_CHARS_PER_END, _UNMASKED_CHARS_PER_END
    ).otherwise(0)
    asterisks = F.repeat(F.lit("*"), length - 2 * unmasked_len)
    return F.concat(F.left(text, unmasked_len), asterisks, F.right(text, unmasked_len))
