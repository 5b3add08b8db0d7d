from pyspark.sql import functions as F

from pyspark.sql import functions as F

from botica.operators import customers as cust
from botica.operators import quality
from botica.sources.uploads import parse_customer_uploads, split_fields
from tests.builders import table

HEADER = "identificacion;nombre;apellido;telefono;correo;estado"


def uploads(spark, lines, file_name="a.csv"):
    # made-up customer files for the tests
    rows = [(file_name, 1, "﻿" + HEADER)] + [(file_name, i + 2, line) for i, line in enumerate(lines)]
    return table(spark, "customer_uploads", rows)


def test_split_respects_quotes_and_keeps_empty_fields(spark):
    df = spark.createDataFrame([('1;"Pérez; hijo";;x',)], "line string")
    (row,) = df.select(split_fields(F.col("line")).alias("f")).collect()
    assert row.f == ["1", "Pérez; hijo", None, "x"]


def test_parse_lines(spark):
    parsed = {
        r.line_no: r
        for r in parse_customer_uploads(
            uploads(spark, ["007;Ana;Ruiz;1;a@x.test;NORMAL\r", "", "1;2;3;4;5", "1;2;3;4;5;6;7", '9;"Lu; hijo";;;;'])
        ).collect()
    }
    assert parsed[2].national_id == "007" and parsed[2].standing == "NORMAL" and parsed[2].reject_reason is None
    assert parsed[3].reject_reason == "blank"
    assert parsed[4].reject_reason == "field_count" and parsed[4].national_id is None
    assert parsed[5].reject_reason == "field_count"
    assert parsed[6].first_name == "Lu; hijo" and parsed[6].last_name is None and parsed[6].standing is None


def test_only_one_carriage_return_is_stripped_and_control_characters_stay(spark):
    lines = ["1;Ana;Ruiz;;;NORMAL\r\r", "2;A\u0001B;Ruiz;;;NORMAL"]
    parsed = {r.line_no: r for r in parse_customer_uploads(uploads(spark, lines)).collect()}
    assert parsed[2].standing == "NORMAL\r"
    assert parsed[3].first_name == "A\u0001B"


def test_import_rules_and_numbering(spark):
    stored = table(spark, "customers", [(40, "111", "A", "B", None, None, "NORMAL")])
    lines = [
        "222;Bea;C;;;NORMAL",
        "111;Dup;Stored;;;NORMAL",
        "333;Eva;D;;;normal",
        "222;Dup;Later;;;NORMAL",
        "444;" + "x" * 51 + ";E;;;NORMAL",
        ";Sin;Id;;;",
        ";Sin;Id2;;;",
        "0222;Cero;F;;;EN MORA",
    ]
    parsed = parse_customer_uploads(uploads(spark, lines))
    accepted, rejected = cust.import_customers(parsed, stored)
    got = sorted((r.customer_id, r.national_id, r.first_name) for r in accepted.collect())
    assert got == [(41, None, "Sin"), (42, None, "Sin"), (43, "0222", "Cero"), (44, "222", "Bea")]
    reasons = {r.line_no: r.reject_reason for r in rejected.collect()}
    assert reasons == {3: "duplicate_national_id", 4: "domain", 5: "duplicate_national_id", 6: "length"}


def test_numbering_does_not_depend_on_file_split(spark):
    stored = table(spark, "customers", [])
    one = uploads(spark, ["5;a;;;;", "3;b;;;;", "9;c;;;;"], "x.csv")
    two = uploads(spark, ["5;a;;;;"], "x1.csv").unionByName(uploads(spark, ["3;b;;;;", "9;c;;;;"], "x2.csv"))
    ids_one = {r.national_id: r.customer_id for r in cust.import_customers(parse_customer_uploads(one), stored)[0].collect()}
    ids_two = {r.national_id: r.customer_id for r in cust.import_customers(parse_customer_uploads(two), stored)[0].collect()}
    assert ids_one == ids_two == {"3": 1, "5": 2, "9": 3}


def test_consecutive_ids_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("k"))
    numbered = cust.consecutive_ids(df, [F.col("k").asc()], 100, "cid").collect()
    assert sorted(r.cid for r in numbered) == list(range(101, 5101))
    assert all(r.cid == r.k + 101 for r in numbered)


def test_validation_rules(spark):
    customers = table(
        spark,
        "customers",
        [(1, None, "A", None, None, None, None), (2, None, "B", None, None, None, "normal"),
         (3, "7", "C" * 51, None, None, None, "NORMAL"), (3, "7", "D", None, None, None, None)],
    )
    keys = quality.primary_key_violations("customers", customers).collect()
    assert [(r.key_value, r.row_count) for r in keys] == [("3", 2)]
    uniq = quality.check_unique_national_id(customers).collect()
    assert [(r.national_id, r.customer_ids) for r in uniq] == [("7", [3, 3])]
    dom = quality.domain_violations("customers", "standing", customers).collect()
    assert [(r.value, r.row_count) for r in dom] == [("normal", 1)]


def test_orphans(spark):
    labs = table(spark, "banks", [(1, "b")])
    accounts = table(spark, "bank_accounts", [("a", 1, 1, None, None), ("b", 1, 99, None, None), ("c", 1, None, None, None)])
    assert [r.account_id for r in quality.orphans(accounts, "bank_id", labs).collect()] == ["b"]


def test_duplicate_customers_ignore_formatting(spark):
    customers = table(
        spark, "customers",
        [(1, "0012", None, None, None, None, None), (2, "12", None, None, None, None, None),
         (3, " 1 2", None, None, None, None, None), (4, "000", None, None, None, None, None),
         (5, "000", None, None, None, None, None)],
    )
    (row,) = cust.duplicate_customers(customers).collect()
    assert (row.national_key, row.customer_ids, row.variants) == ("12", [1, 2, 3], [" 1 2", "0012", "12"])


def test_upload_files_round_trip(spark, tmp_path):
    from botica.sources.uploads import read_upload_files

    # made-up upload files
    files = {
        "x1.csv": ["﻿" + HEADER, "007;Ana;Ruiz;1;a@x.test;NORMAL", '9;"Lu; hijo";;;;', ""],
        "x2.csv": [HEADER, "5;b;;;;"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    got = sorted(tuple(r) for r in read_upload_files(spark, str(tmp_path)).collect())
    want = sorted(
        (name, i + 1, line.removeprefix("\ufeff") + "\r") for name, lines in files.items() for i, line in enumerate(lines)
    )
    assert got == want
    parsed = {(r.file_name, r.line_no): r for r in parse_customer_uploads(read_upload_files(spark, str(tmp_path))).collect()}
    assert parsed[("x1.csv", 2)].national_id == "007" and parsed[("x1.csv", 2)].standing == "NORMAL"
    assert parsed[("x1.csv", 4)].reject_reason == "blank"


def test_files_are_numbered_alike_whole_and_in_pieces(spark, tmp_path):
    from botica.sources.uploads import read_upload_files

    texts = {"a.csv": "".join(f"line {i}\r\n" if i % 7 else "\n" for i in range(1, 400)), "b.csv": "head\nlast", "c.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    wanted = [(n, i, x) for n, t in texts.items() for i, x in enumerate(t.removesuffix("\n").split("\n"), 1) if t]
    found = {}
    for size in ("128m", "100b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        try:
            lines = read_upload_files(spark, str(tmp_path))
            found[size] = lines.select(F.spark_partition_id()).distinct().count()
            assert sorted(tuple(r) for r in lines.collect()) == sorted(wanted)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
