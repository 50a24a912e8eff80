"""E-mail encryption round trip. The key below is made up for the test."""

from pyspark.sql import functions as F

from subledger.operators.encryption import decrypt_column, encrypt_column
from subledger.plans.security import encrypt_subscriber_emails
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables

KEY = b"test-key-0000000"
OTHER = b"other-key-000000"


def test_round_trip_wrong_key_and_length(spark):
    email = "first.last.with.a.long.name@somewhere.example"  # 46 characters
    df = spark.createDataFrame([(1, email), (2, None), (3, "é@x.y")], "customer_id long, email string")
    enc = encrypt_column(df, "email", "encrypted_email", KEY)
    rows = {r.customer_id: r for r in decrypt_column(enc, "encrypted_email", "plain", KEY).collect()}
    assert rows[1].plain == email and rows[2].plain is None and rows[3].plain == "é@x.y"
    lengths = {r.customer_id: r.n for r in enc.select("customer_id", F.length("encrypted_email").alias("n")).collect()}
    assert lengths[1] == len(email.encode()) + 28 and lengths[3] == len("é@x.y".encode()) + 28
    wrong = decrypt_column(enc, "encrypted_email", "plain", OTHER).where(F.col("plain").isNotNull()).count()
    assert wrong == 0


def test_key_does_not_appear_in_plans(spark):
    df = spark.createDataFrame([(1, "a@b.c")], "customer_id long, email string")
    enc = encrypt_column(df, "email", "encrypted_email", KEY)
    plan = enc._jdf.queryExecution().toString()
    assert KEY.hex().upper() not in plan.upper() and KEY.decode() not in plan


def test_stored_versions_gain_the_column_without_a_rewrite(spark, data_root, tmp_path):
    tables, store = Tables(spark, f"{data_root}/sf0.001"), SnapshotStore(spark, str(tmp_path))
    store.commit({"subscribers": tables.subscribers, "bills": tables.bills})
    files = set(store.read("subscribers").inputFiles())
    encrypt_subscriber_emails(spark, f"{data_root}/sf0.001", KEY, str(tmp_path))
    store = SnapshotStore(spark, str(tmp_path))
    old, new = store.read("subscribers", 0), store.read("subscribers", 1)
    assert old.schema["encrypted_email"].dataType.simpleString() == "binary" and set(old.inputFiles()) == files
    assert old.where("encrypted_email is not null").isEmpty() and not new.where("encrypted_email is not null").isEmpty()
    assert store.read_all("subscribers").where("encrypted_email is null").count() >= old.count()


def test_add_column_links_every_table(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit({"a": spark.range(3), "b": spark.range(2)})
    store.add_column("a", "note", "string")
    store.add_column("b", "size", "decimal(6,2)")
    again = SnapshotStore(spark, str(tmp_path))
    assert [tuple(r) for r in again.read("a").orderBy("id").collect()] == [(0, None), (1, None), (2, None)]
    assert again.read("b").columns == ["id", "size"] and len(again.versions()) == 3
    assert {f.split("/v")[-1][:9] for f in again.read("a").inputFiles()} == {"000000000"}
