"""strata: a layered (bronze, silver, gold) sales pipeline on Spark.

The package turns a raw sales feed into typed bronze rows, validated silver rows
with exact revenue, and two gold reports (daily revenue with a rolling mean, and a
product leaderboard). Every stage is a ``DataFrame -> DataFrame`` function, so the
same code runs on a laptop session and on a large cluster; the contract in
``strata/contracts/sales_v1.json`` drives the data-quality checks.

Subpackages:

* ``strata.sources``   readers and writers: the feed, CSV landing folders, stored tables
* ``strata.functions`` column expressions: money arithmetic, reject rules, CSV fields
* ``strata.operators`` transforms and reports over DataFrames
* ``strata.plans``     end-to-end jobs: loads, refreshes, contract validation
* ``strata.streaming`` Structured Streaming versions of the ingest and rollups
"""

__version__ = "0.1.0"
