"""Policy-based hashing and masking of PII columns."""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey, mask


class ProtectionMethod(StrEnum):
    """How a column is protected. Hashed values stay joinable; masked values stay readable."""

    HASH = "hash"
    MASK = "mask"


ProtectionPolicy = Mapping[str, ProtectionMethod | str]


def protect_columns(
    rows: DataFrame, policy: ProtectionPolicy, key: SecretKey
) -> DataFrame:
    """Trim, then hash or mask, each column in the policy. Other columns are unchanged.

    Unknown columns raise an error, because ignoring a typo would publish the intended column in
    plaintext.
    """
    if not isinstance(key, SecretKey):
        raise ValueError("a secret key is required to protect personal data")
    if unknown := sorted(set(policy) - set(rows.columns)):
        raise ValueError(f"the policy names unknown columns: {', '.join(unknown)}")
    transforms = {ProtectionMethod.HASH: key.hash, ProtectionMethod.MASK: mask}
    return rows.withColumns(
        {
            name: transforms[ProtectionMethod(method)](
                F.trim(F.col(name).cast("string"))
            )
            for name, method in policy.items()
        }
    )
