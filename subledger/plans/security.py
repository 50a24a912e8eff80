"""E-mail encryption jobs. Keys come from the caller and are never written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators.encryption import decrypt_column, encrypt_column
from subledger.session import new_run_dir
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables


def encrypt_subscriber_emails(spark: SparkSession, tables_dir: str, key: bytes | str,
                              store_dir: str | None = None) -> DataFrame:
    """Write the subscriber table with an added encrypted_email column (the
    plaintext column stays) and return customer_id, email, encrypted_email.

    The column is declared for the stored table, so versions of it that
    ``store_dir`` already holds read with NULL there and stay as they are."""
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "subscriber_email_encryption"))
    version = store.commit({"subscribers": encrypt_column(t.subscribers, "email", "encrypted_email", key)},
                           columns={"subscribers": {"encrypted_email": "binary"}})
    return store.read("subscribers", version).select("customer_id", "email", "encrypted_email")


def decrypt_subscriber_emails(encrypted: DataFrame, key: bytes | str) -> DataFrame:
    """customer_id and email_plain decrypted from encrypted_email; NULL for
    every row when the key is wrong."""
    return decrypt_column(encrypted, "encrypted_email", "email_plain", key).select("customer_id", "email_plain")
