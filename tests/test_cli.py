"""The command line lists the jobs and runs one into a Parquet folder."""

import tempfile

from millrun import __main__ as cli


def test_unknown_job_is_refused(spark, tiny_dir, capsys):
    assert cli.main(["run", "no_such_job", tiny_dir], spark=spark) == 2
    assert "unknown job" in capsys.readouterr().err
