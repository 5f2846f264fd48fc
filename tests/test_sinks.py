import pytest
from pyspark.sql import functions as F
from salestream.sinks import jdbc
from salestream.sinks.tables import committed_versions, ensure_tables, read_current, write_next, write_version
from salestream.schema import TRANSACTION_SCHEMA


def test_versioned_tables_commit_and_keep_existing(spark, tmp_path):
    import os

    root = str(tmp_path)
    ensure_tables(spark, root, {"t": TRANSACTION_SCHEMA})
    assert committed_versions(spark, root, "t") == [0]
    rows = spark.createDataFrame([("a",)], "transaction_id string")
    assert write_next(rows, root, "t") == 1
    ensure_tables(spark, root, {"t": TRANSACTION_SCHEMA})
    assert committed_versions(spark, root, "t") == [0, 1]
    assert [r.transaction_id for r in read_current(spark, root, "t").collect()] == ["a"]
    # Writing a version again adds an attempt beside the first; nothing is deleted.
    write_version(rows, root, "t", 1)
    assert len(os.listdir(os.path.join(root, "t", "v=0000000001"))) == 2
    assert read_current(spark, root, "t").count() == 1
    # An attempt without Spark's success marker is not committed.
    os.makedirs(os.path.join(root, "t", "v=0000000002", "a=unfinished"))
    assert committed_versions(spark, root, "t") == [0, 1]


def test_jdbc_batches_hold_at_most_a_thousand_rows(spark):
    rows = spark.range(0, 25_000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("transaction_id"), F.col("id").alias("v"))
    staged, slots = jdbc.assign_batches(rows, ["transaction_id"], 1000)
    sizes = {r[jdbc.BATCH_COLUMN]: r["count"] for r in staged.groupBy(jdbc.BATCH_COLUMN).count().collect()}
    assert sum(sizes.values()) == 25_000
    assert max(sizes.values()) <= 1000
    assert all(0 <= b < slots for b in sizes)
    again, _ = jdbc.assign_batches(rows, ["transaction_id"], 1000)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in staged.collect())


class _FlakyConnection:
    """A stand-in connection that fails the first attempts of chosen batches."""

    def __init__(self, failures):
        self.failures = dict(failures)
        self.applied, self.rolled_back, self.closed = [], 0, False

    def execute(self, sql, params):
        batch = params[0]
        if self.failures.get(batch, 0) > 0:
            self.failures[batch] -= 1
            raise RuntimeError("simulated lost connection")
        self.pending = batch

    def commit(self):
        self.applied.append(self.pending)

    def rollback(self):
        self.rolled_back += 1

    def close(self):
        self.closed = True


def test_jdbc_failed_batches_are_retried_up_to_five_times():
    conn = _FlakyConnection({1: 5, 3: 2})
    attempts = jdbc.apply_batches(lambda: conn, "MERGE", range(5), retries=5, backoff=0)
    assert conn.applied == [0, 1, 2, 3, 4]
    assert attempts == 5 + 5 + 2 and conn.rolled_back == 7 and conn.closed
    with pytest.raises(RuntimeError):
        jdbc.apply_batches(lambda: _FlakyConnection({0: 6}), "MERGE", range(1), retries=5, backoff=0)


def test_merge_statement_updates_every_non_key_column():
    sql = jdbc.merge_statement("sales", "sales_staging", ["transaction_date", "category"], ["transaction_date", "category", "total_sales"])
    assert "ON (t.transaction_date = s.transaction_date AND t.category = s.category)" in sql
    assert "UPDATE SET total_sales = s.total_sales" in sql
    assert "WHERE _batch = ?" in sql


def test_keyed_table_statement_for_jdbc_targets():
    from salestream.sinks.tables import LEDGER_TABLES

    sql = jdbc.create_table_statement("sales_per_category", LEDGER_TABLES["sales_per_category"], ["transaction_date", "category"])
    assert sql == (
        "CREATE TABLE sales_per_category (transaction_date DATE, category VARCHAR(255), "
        "total_sales DOUBLE PRECISION, PRIMARY KEY (transaction_date, category))"
    )
