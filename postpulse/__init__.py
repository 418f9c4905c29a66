"""postpulse: hashtag and word trends over short news posts, on Spark.

Posts arrive as CSV exports dropped into a folder (or as a table of posts).
The package turns them into rankings, per-date and per-window counts,
windowed JSON exports for dashboards, and rollups of those exports, in batch
and as Structured Streaming jobs.  Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.

Subpackages:

* ``functions`` - column expressions: tokens, case folding, UTF-16 length,
  event time, UTC calendar fields.
* ``sources``   - readers: the posts table, the feed folder of CSV exports,
  the folder of windowed JSON exports.
* ``operators`` - counts, rankings, windows, rollups, sketches, audits.
* ``streaming`` - long-running jobs: leaderboards, the windowed export,
  ingestion, de-duplication and upserted tables.
* ``plans``     - named jobs that wire sources, operators and sinks together
  for a data folder.
"""

POST_COLUMNS = ("date", "hour", "text", "source", "username", "hashtags")
