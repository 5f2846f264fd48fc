import glob
import json
import os
import shutil

import pytest

import contract_oracle as oracle


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_log(spark, base_dir, table, folder, pieces):
    """Cut a log table into files by seq range, with modification times in seq order."""
    staging = f"{folder}-staging"
    log = spark.read.parquet(f"{base_dir}/{table}.parquet")
    log.repartitionByRange(pieces, "seq").write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    return files


def _release(files, folder, start, stop, clock=[1_700_000_000]):
    for path in files[start:stop]:
        target = os.path.join(folder, os.path.basename(path))
        shutil.copy(path, target)
        clock[0] += 10
        os.utime(target, (clock[0], clock[0]))


@pytest.fixture()
def camel_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "camel-log")
    return folder, _split_log(spark, sf001, "txn_log", folder, 5)


@pytest.fixture()
def snake_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "snake-log")
    return folder, _split_log(spark, sf001, "txn_log_snake", folder, 4)


def test_console_lines_and_printing(spark):
    from salestream.sinks.console import format_row, print_rows

    rows = spark.createDataFrame([(1, "a"), (2, None)], "seq long, name string")
    assert sorted(format_row(r) for r in rows.collect()) == ["1|a", "2|"]
    print_rows(rows)
