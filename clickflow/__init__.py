"""clickflow: clickstream analytics for an online shop, written as Spark jobs.

The package turns a raw click log into bronze, silver and gold tables, keeps
row history for as-of reads, clusters tables for selective reads, reports on
revenue, conversion, funnels and per-user behaviour, and trains regression and
text-classification models, all with the DataFrame API, Spark SQL, MLlib and
Structured Streaming.

Sub-packages:

* ``sources``    reading the shop tables, landed text files, checked writes.
* ``functions``  column expressions shared by every job (product name, rates,
                 exact money sums).
* ``operators``  DataFrame -> DataFrame building blocks (dedup, skew-aware
                 joins and running windows, metrics, reports, statistics,
                 merges, clustering).
* ``plans``      jobs that read and write tables: the layered jobs, publishing,
                 the versioned table, incremental refresh and the models.
* ``streaming``  Structured Streaming versions of ingestion, counting, dedup,
                 windowed revenue and batch upserts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
