"""Column encryption with authenticated AES (GCM, a fresh IV per value).

The key travels as the only value of a one-row broadcast table, so neither
plans nor event logs hold it. Encrypting adds a column and keeps the
plaintext one: it hides nothing until the caller drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__key"


def _with_key(df: DataFrame, key: bytes | str) -> DataFrame:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes long")
    return df.crossJoin(F.broadcast(df.sparkSession.createDataFrame([(bytearray(raw),)], f"{_KEY} binary")))


def encrypt_column(df: DataFrame, column: str, into: str, key: bytes | str) -> DataFrame:
    """Add ``into`` = AES-GCM ciphertext of the column's UTF-8 bytes (IV and
    tag included: plaintext length + 28 bytes); NULL stays NULL."""
    return _with_key(df, key).withColumn(into, F.aes_encrypt(F.col(column), F.col(_KEY), F.lit("GCM"))).drop(_KEY)


def decrypt_column(df: DataFrame, column: str, into: str, key: bytes | str) -> DataFrame:
    """Add ``into`` = the whole decrypted text; NULL for a wrong key."""
    return _with_key(df, key).withColumn(into, F.try_aes_decrypt(F.col(column), F.col(_KEY), F.lit("GCM")).cast("string")).drop(_KEY)
