from decimal import Decimal as D
from botica.cli import main
from tests.builders import d, table


def order(i, status="DEBE", customer=1):
    return (i, customer, D(0), d("2024-01-01"), status)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def _fields(schema):
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in schema.fields)


def test_a_batch_is_appended_from_the_command_line(spark, tmp_path, monkeypatch):
    for name in ("order_headers", "customers"):
        rows = [order(1)] if name == "order_headers" else [(1, "1", "A", "B", None, None, "NORMAL")]
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    batch = table(spark, "order_headers", [order(1), order(2), order(3, "OTHER"), order(4, customer=9)])
    batch.selectExpr("*", "order_id AS seq").write.parquet(str(tmp_path / "batch"))
    before = files(tmp_path / "order_headers.parquet")
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    arguments = ["--batch", str(tmp_path / "batch"), "--data", str(tmp_path), "--out", str(tmp_path / "outcome")]
    main(["append", "order_headers", *arguments])
    outcome = {r.row_id: r.outcome for r in spark.read.parquet(str(tmp_path / "outcome")).collect()}
    assert outcome == {1: "primary_key", 2: "loaded", 3: "domain", 4: "foreign_key"}
    assert before.items() <= files(tmp_path / "order_headers.parquet").items()
    assert {r.order_id for r in spark.read.parquet(str(tmp_path / "order_headers.parquet")).collect()} == {1, 2}
