"""Charts, reasons, and bringing catalogue, recommendations and model up to date."""

from __future__ import annotations

import numpy as np
from helpers import assert_same
from reelgrid.plans import recommending, statistics


def test_charts_and_reasons(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(statistics.run_genre_charts(spark, folder), folder, statistics.GENRE_CHARTS_SQL)
        assert_same(recommending.run_explain_recommendations(spark, folder), folder, recommending.EXPLAIN_RECOMMENDATIONS_SQL)
