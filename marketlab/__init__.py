"""marketlab: Spark jobs for ledger, basket and rating analytics.

The package turns the work of a mobile-money ledger analysis, a market-basket
study, a joke and movie recommender service and a movie-rating ingestion
pipeline into DataFrame-in, DataFrame-out operators that run on any Spark
cluster.

Layout:

* ``sources``   readers for the raw inputs (CSV exports, block files, catalogs,
  message logs), each with a declared schema and a rejects output.
* ``functions`` column expressions shared by several operators.
* ``operators`` the relational, mining and model operators.
* ``plans``     end-to-end jobs that read a folder of tables and chain operators.
* ``streaming`` Structured Streaming jobs over the rating message log.
"""

__version__ = "0.1.0"
