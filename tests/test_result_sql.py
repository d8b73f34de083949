"""Jobs with an exact answer, checked against SQL statements of the result run in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same

from reelgrid.plans import loading, recommending, statistics

CASES = [
    (statistics.run_read_rating_documents, statistics.READ_RATING_DOCUMENTS_SQL),
    (statistics.run_read_movie_documents, statistics.READ_MOVIE_DOCUMENTS_SQL),
    (statistics.run_preview_ratings, statistics.PREVIEW_RATINGS_SQL),
    (statistics.run_genre_counts, statistics.GENRE_COUNTS_SQL),
    (statistics.run_genre_dimension, statistics.GENRE_DIMENSION_SQL),
    (statistics.run_movie_genre_pairs, statistics.MOVIE_GENRE_PAIRS_SQL),
    (statistics.run_user_rating_counts, statistics.USER_RATING_COUNTS_SQL),
    (statistics.run_movie_rating_totals, statistics.MOVIE_RATING_TOTALS_SQL),
    (statistics.run_movies_with_stats, statistics.MOVIES_WITH_STATS_SQL),
    (statistics.run_genre_rating_totals, statistics.GENRE_RATING_TOTALS_SQL),
    (statistics.run_unknown_movie_ratings, statistics.UNKNOWN_MOVIE_RATINGS_SQL),
    (statistics.run_user_counter_drift, statistics.USER_COUNTER_DRIFT_SQL),
    (statistics.run_dedupe_rating_documents, statistics.DEDUPE_RATING_DOCUMENTS_SQL),
    (statistics.run_latest_rating_per_pair, statistics.LATEST_RATING_PER_PAIR_SQL),
    (statistics.run_dedupe_movie_documents, statistics.DEDUPE_MOVIE_DOCUMENTS_SQL),
    (statistics.run_rating_value_check, statistics.RATING_VALUE_CHECK_SQL),
    (loading.run_decode_movie_lines, loading.DECODE_MOVIE_LINES_SQL),
    (loading.run_parse_rating_csv_lines, loading.PARSE_RATING_CSV_LINES_SQL),
    (loading.run_parse_rating_dat_lines, loading.PARSE_RATING_DAT_LINES_SQL),
    (loading.run_parse_movie_csv_lines, loading.PARSE_MOVIE_CSV_LINES_SQL),
    (loading.run_parse_movie_dat_lines, loading.PARSE_MOVIE_DAT_LINES_SQL),
    (loading.run_bad_rating_lines, loading.BAD_RATING_LINES_SQL),
    (loading.run_bad_movie_lines, loading.BAD_MOVIE_LINES_SQL),
    (loading.run_load_row_counts, loading.LOAD_ROW_COUNTS_SQL),
    (loading.run_rejected_line_reasons, loading.REJECTED_LINE_REASONS_SQL),
    (loading.run_merge_user_counters, loading.MERGE_USER_COUNTERS_SQL),
    (loading.run_load_csv_dataset, loading.LOAD_CSV_DATASET_SQL),
    (loading.run_load_dat_dataset, loading.LOAD_DAT_DATASET_SQL),
    (recommending.run_recommend_from_stored_factors, recommending.RECOMMEND_FROM_STORED_FACTORS_SQL),
    (loading.run_merge_movie_totals, loading.MERGE_MOVIE_TOTALS_SQL),
    (recommending.run_score_rating_pairs, recommending.SCORE_RATING_PAIRS_SQL),
    (recommending.run_top_k_per_user, recommending.TOP_K_PER_USER_SQL),
    (recommending.run_top_k_titled, recommending.TOP_K_TITLED_SQL),
    (recommending.run_recommended_already_rated, recommending.RECOMMENDED_ALREADY_RATED_SQL),
    (recommending.run_recommendation_genre_counts, recommending.RECOMMENDATION_GENRE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
