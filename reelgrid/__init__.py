"""reelgrid: movie-rating analytics and recommendations on Apache Spark.

The library loads movie catalogues and rating files (CSV or ``::``-separated
lines) into typed tables, keeps per-user, per-movie and per-genre statistics in
batch or from a stream, fits an alternating-least-squares collaborative filter
and writes each user's top recommendations, plain and with titles.

Every public function takes and returns DataFrames (or a session plus paths),
so Catalyst sees whole plans: filters and projections reach the Parquet scans,
aggregations run partially before their shuffles, and nothing is collected to
the Spark driver.
"""

__version__ = "0.1.0"
