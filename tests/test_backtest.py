"""The forecast backtest and the registry of fitted models."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import forecast, model_registry, pacing
from ledgerline.sources import read_table

KEYS = ["segment_id", "metric", "year", "month", "cut_workday"]


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return f"{tmp_path_factory.mktemp('models')}/registry"


def test_later_amounts_do_not_reach_a_forecast(spark, sf0001):
    settled = pacing.settled_rows(pacing.metric_series(read_table(spark, sf0001, "revenue_daily"))).where("metric = 'total'")
    calendar = read_table(spark, sf0001, "work_calendar")
    profile = forecast.fit_revenue_model(settled.where("day < '2026-01-01'"), "total", max_iter=3).pipeline
    cut = calendar.where("year = 2026 and month = 5 and work_day_num = 10 and work_day_flag = 1").first()["cal_date"]
    later = F.col("day") > F.lit(cut)
    changed = settled.withColumns({c: F.when(later, F.col(c) * 3 + 1000).otherwise(F.col(c)).cast("decimal(18,2)") for c in ("amount", "cum_amount")})
    first, second = (
        {tuple(r[k] for k in KEYS): r for r in forecast.backtest(forecast.forecast_cuts(rows, [(2026, 4), (2026, 5), (2026, 6)], [5, 10]), calendar, profile).collect()}
        for rows in (settled, changed)
    )
    assert first.keys() == second.keys() and {k[3] for k in first} == {4, 5, 6}
    for key, row in first.items():
        assert (row["forecast_total"] == pytest.approx(second[key]["forecast_total"])) == (key[3] < 6)
        assert (row["actual_total"] == second[key]["actual_total"]) == (key[3] < 5)


def test_known_data_fits_nothing(spark, sf0001, tmp_path, monkeypatch):
    rows = pacing.settled_rows(pacing.metric_series(read_table(spark, sf0001, "revenue_daily")))
    first = model_registry.fitted_models(rows, ["total"], f"{tmp_path}/models", max_iter=2)["total"]

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(model_registry, "fit_revenue_model", refuse)
    again = model_registry.fitted_models(rows.repartition(5), ["total"], f"{tmp_path}/models", max_iter=2)["total"]
    assert again.predict(rows).agg(F.sum("predicted_amount")).first()[0] == pytest.approx(first.predict(rows).agg(F.sum("predicted_amount")).first()[0])
    with pytest.raises(AssertionError, match="fitted again"):
        model_registry.fitted_models(rows.where("day < '2026-06-01'"), ["total"], f"{tmp_path}/models", max_iter=2)
