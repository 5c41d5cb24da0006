"""The held-out evaluation: its user-based and item-based rows equal an
independent DuckDB computation; the factor row covers every held-out
rating with a finite error."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_result
from ratescope.plans import recommender
from ratescope.plans import reference_sql as sql

_SPLIT = """,
dated AS (SELECT p.user_id, p.item_id, p.rating, l.date FROM prepared p
          JOIN latest l ON l.user_id = p.user_id AND l.item_id = p.item_id),
cnt AS (SELECT user_id, count(*) AS n FROM prepared GROUP BY user_id),
held AS (
  SELECT user_id, item_id, rating FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.user_id ORDER BY d.date DESC, d.item_id DESC) AS rn
    FROM dated d JOIN cnt c ON c.user_id = d.user_id WHERE c.n > 5)
  WHERE rn = 1),
train AS (
  SELECT * FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = p.user_id AND h.item_id = p.item_id))"""


def _on_train(statement_tail: str) -> str:
    return statement_tail.replace("FROM prepared", "FROM train").replace("JOIN prepared", "JOIN train")


def _report(pred_cte: str) -> str:
    return f""",
pred AS ({pred_cte})
SELECT count(*) AS n_held_out, count(pr.prediction) AS n_predicted,
       sqrt(avg((pr.prediction - h.rating) * (pr.prediction - h.rating))) AS rmse,
       avg(abs(pr.prediction - h.rating)) AS mae
FROM held h LEFT JOIN pred pr ON pr.user_id = h.user_id AND pr.item_id = h.item_id"""


def _user_based_sql() -> str:
    sims = sql._USER_ALL[len(sql._PREPARED):].split(",\nupred AS")[0]
    pred = """SELECT h.user_id, h.item_id, sum(n.sim * t.rating) / sum(n.sim) AS prediction
      FROM held h JOIN unbr n ON n.target_id = h.user_id
      JOIN train t ON t.user_id = n.neighbor_id AND t.item_id = h.item_id
      GROUP BY 1, 2 HAVING count(*) >= 3"""
    return "WITH " + sql._PREPARED + _SPLIT + _on_train(sims) + _report(pred)


def _item_based_sql() -> str:
    sims = sql._ITEM_ALL[len(sql._PREPARED):].split(",\nipred AS")[0]
    pred = """SELECT h.user_id, h.item_id, sum(n.sim * t.rating) / sum(n.sim) AS prediction
      FROM held h JOIN inbr n ON n.item_id = h.item_id
      JOIN train t ON t.user_id = h.user_id AND t.item_id = n.neighbor_id
      GROUP BY 1, 2 HAVING count(*) >= 3"""
    return "WITH " + sql._PREPARED + _SPLIT + _on_train(sims) + _report(pred)


def test_holdout_report(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["method"]: r for r in recommender.recommendation_holdout_error(spark, data_dir).collect()}
    assert set(got) == {"user_based", "item_based", "latent_factors"}
    for method, statement in (("user_based", _user_based_sql()), ("item_based", _item_based_sql())):
        exp = duckdb_result(data_dir, statement).iloc[0]
        row = got[method]
        assert row["n_held_out"] == exp["n_held_out"] > 0
        assert row["n_predicted"] == exp["n_predicted"]
        assert row["rmse"] == pytest.approx(exp["rmse"], rel=1e-9)
        assert row["mae"] == pytest.approx(exp["mae"], rel=1e-9)
        assert row["coverage"] == pytest.approx(exp["n_predicted"] / exp["n_held_out"])
    factors = got["latent_factors"]
    assert factors["n_predicted"] == factors["n_held_out"]
    assert math.isfinite(factors["rmse"]) and factors["rmse"] < 2.5


def test_split_is_read_from_disk_not_from_the_log(spark, data_root):
    report = recommender.recommendation_holdout_error(spark, f"{data_root}/sf0.001")
    files = {f.rsplit("/", 2)[-2] for f in report.inputFiles()}
    assert "held" in files and "reviews.parquet" not in {f.rsplit("/", 1)[-1] for f in report.inputFiles()}
