from botica.operators.appends import append_rows
from tests.builders import table


def test_repeated_bank_id_is_rejected(spark):
    ids = [9, 2, 7, 4, 5, 6, 8, 2, 1, 10]
    batch = spark.createDataFrame(
        [(str(b), f"banco {i}", i) for i, b in enumerate(ids)], "bank_id string, name string, seq long"
    )
    accepted, rejected = append_rows("banks", table(spark, "banks", []), batch)
    assert accepted.count() == 9
    (bad,) = rejected.collect()
    assert (bad.bank_id, bad.seq, bad.reasons) == (2, 7, ["duplicate_key"])


def test_customer_rules(spark):
    stored = table(spark, "customers", [(1, "100", "A", "B", None, None, "NORMAL")])
    batch = spark.createDataFrame(
        [
            ("1", "200", "Dup", "Key", None, None, "NORMAL", 1),
            ("2", "100", "Dup", "Id", None, None, "NORMAL", 2),
            ("3", "300", "x" * 51, "Long", None, None, "normal", 3),
            (None, "400", "Null", "Key", None, None, None, 4),
            ("abc", "500", "Bad", "Type", None, None, None, 5),
            ("6", None, "Ok", None, None, None, None, 6),
            ("7", None, "Ok2", None, None, None, "EN MORA", 7),
        ],
        "customer_id string, national_id string, first_name string, last_name string, phone string, "
        "email string, standing string, seq long",
    )
    accepted, rejected = append_rows("customers", stored, batch)
    assert sorted(r.customer_id for r in accepted.collect()) == [6, 7]
    reasons = {r.seq: r.reasons for r in rejected.collect()}
    assert reasons[1] == ["stored_key"]
    assert reasons[2] == ["unique"]
    assert reasons[3] == ["domain:standing", "length:first_name"]
    assert reasons[4] == ["null_key"]
    assert reasons[5] == ["type:customer_id", "null_key"]


def test_orphan_account_is_rejected(spark):
    banks = table(spark, "banks", [(1, "a"), (2, "b")])
    customers = table(spark, "customers", [(1, None, None, None, None, None, None)])
    batch = spark.createDataFrame(
        [("c1", 1, 1, "001", "ahorro", 1), ("c4", 1, 3, "004", "ahorro", 2)],
        "account_id string, customer_id long, bank_id long, account_number string, account_type string, seq long",
    )
    accepted, rejected = append_rows(
        "bank_accounts", table(spark, "bank_accounts", []), batch, {"banks": banks, "customers": customers}
    )
    assert [r.account_id for r in accepted.collect()] == ["c1"]
    assert [r.reasons for r in rejected.collect()] == [["foreign_key:bank_id"]]
