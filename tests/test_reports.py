"""Film reports and card monitoring against SQL in DuckDB."""

from __future__ import annotations

import pytest

from halyard.plans import card_monitor, film_reports
from tests.helpers import assert_matches_sql, duck, folder

CASES = {
    "money_complete": (film_reports.money_complete, film_reports.MONEY_COMPLETE_SQL),
    "top_company_genres": (film_reports.top_company_genres, film_reports.TOP_COMPANY_GENRES_SQL),
    "genre_month_profit": (film_reports.genre_month_profit, film_reports.GENRE_MONTH_PROFIT_SQL),
    "merchant_velocity": (card_monitor.merchant_velocity, card_monitor.MERCHANT_VELOCITY_SQL),
    "country_agreement": (card_monitor.country_agreement, card_monitor.COUNTRY_AGREEMENT_SQL),
    "score_monitor": (card_monitor.score_monitor, card_monitor.SCORE_MONITOR_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder(scale)), duck(folder(scale)), sql)
