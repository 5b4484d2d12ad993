"""jobloom: job-market analytics on Spark.

Scraped job postings are normalized (places, pay, work nature), split into a
company / job / salary warehouse, and summarised by count, ranking and share
reports. Spark MLlib clusters job titles, forecasts pay bands and recommends
jobs from users' search histories. Crawled web pages are turned into postings
with DataFrame jobs, and data moves in and out as CSV, JSON Lines, Parquet,
TSV and JDBC.

Sub-packages:

* ``sources``   -- readers, writers and catalog registration.
* ``functions`` -- Column-to-Column rules (places, pay, ids, dates, text).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the batch jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
