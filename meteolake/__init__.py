"""meteolake: daily weather-station analytics on Spark.

The package turns raw weather-service responses into a clean, typed fact table and
answers the questions a regional weather dashboard asks of it: province averages,
daily and seasonal series, year-over-year changes, distributions, outliers and
map-ready tables.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst can push filters into the Parquet scans,
prune columns and plan joins and aggregations for the cluster.

Layout:

* ``sources``    readers and writers for the landed tables, payloads and map features
* ``functions``  column expressions: lenient parsing, name normalisation, storage rounding
* ``operators``  relational building blocks: filters, joins, aggregates, windows, checks
* ``plans``      end-to-end jobs and ready-made reports over a table folder
* ``streaming``  the exactly-once streaming landing of API responses
"""

__version__ = "0.1.0"
