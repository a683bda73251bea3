"""The command-line entry runs reports and jobs over a data folder."""

import os

from helpers import data_dir, duck, same_rows

from workforce.__main__ import main
from workforce.plans import staff_reports as sr


def test_report_written_to_a_folder(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "stats")
    assert main(["report", "department_stats", folder, "--out", out], spark=spark) == 0
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    same_rows(got, duck(sr.DEPARTMENT_STATS_SQL, folder)[1])


def test_job_writes_its_folders(spark, scratch, capsys):
    out = os.path.join(scratch, "exploration")
    assert main(["report", "exploration_job", data_dir("odd"), "--out", out, "--show", "3"], spark=spark) == 0
    assert {"department_analysis", "city_distribution", "age_group_analysis"} <= set(os.listdir(out))
    assert "report" in capsys.readouterr().out
