"""sellerlens: marketplace seller analytics on Apache Spark.

The package turns seller, seller-month panel, order-feed, ad-ledger and
experiment tables into cohort retention, experiment readouts, churn features
and models, GMV forecasts, top-line KPIs and one JSON dashboard report.

Layout:

* ``sources``    declared schemas, table readers, CSV and ingest jobs
* ``functions``  column-level helpers (rounding, distributions, Holt recursion,
                 distributed ranking)
* ``operators``  DataFrame -> DataFrame analytics, one module per area
* ``plans``      named jobs of ``(spark, tables_dir)`` that read the tables and
                 compose operators, plus DuckDB SQL stating what they return
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
