from salestream.__main__ import JOBS, main
from salestream.sinks.tables import committed_versions


def test_command_line_runs_a_job(spark, sf001, tmp_path, capsys):
    main(["running", sf001, str(tmp_path)])
    assert "running: " in capsys.readouterr().out
    assert committed_versions(spark, str(tmp_path), "sales_per_category") == [1]
    assert set(JOBS) == {"ledger", "incremental", "running", "search-export", "ledger-stream", "running-stream"}
