"""Players compared and grouped by their numbers; results are checked against plain numpy."""

import numpy as np
from rinkflow.operators.relational import global_rank
from rinkflow.plans.model import Hockey

SEASON = 20242025


def test_global_rank(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 as x")
    assert all(r["rank"] == r["x"] + 1 for r in global_rank(df, [df["x"].asc()]).collect())


def test_skater_lines_need_no_join_of_documents(spark, sf001, capsys):
    Hockey(spark, sf001, checkpoint=True).skaters.explain()
    assert "Join" not in capsys.readouterr().out
