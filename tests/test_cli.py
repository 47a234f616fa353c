"""The command line lists every query and runs one into a Parquet result."""

from clickwire.__main__ import main
from clickwire.catalog import QUERIES


def test_list(capsys):
    main(["list"])
    names = [line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(QUERIES)


def test_run_writes_result(spark, sf0001, scratch):
    main(["run", "top_agents", "--tables", sf0001, "--set", "k=3", "--write", scratch + "/top"])
    rows = spark.read.parquet(scratch + "/top").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
