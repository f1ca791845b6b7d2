"""edrlens: traffic reports over mobile-network event data records (EDRs) on Spark.

The package turns per-transaction EDRs, a MIME-type-to-category lookup and a gateway
rule file into traffic reports (bytes and hits per domain, bytes per gateway, content
category shares, top subscribers and top categories), plus audits, approximate
summaries and streaming versions of the reports. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  column expressions (byte totals, URL domain, MIME normalisation, ...)
* ``operators``  reusable DataFrame -> DataFrame steps (aggregations, top-N, joins)
* ``sources``    readers with declared schemas (EDR tables, CSV lookup, XML rules)
* ``sinks``      partitioned table writers (append, partition overwrite, year insert)
* ``plans``      the reports and audits, as pure DataFrame -> DataFrame functions
* ``streaming``  Structured Streaming versions of ingest, dedup and the reports
* ``jobs``       one callable per report, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
