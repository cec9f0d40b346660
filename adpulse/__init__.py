"""adpulse: an advertising-event pipeline on Spark.

Raw topic records are parsed into a bronze landing table, a cleaning job routes
each landed event to an accepted (silver) or quarantined (rejects) table, and a
KPI job publishes a per-advertiser gold snapshot. Around that core sit reports
on data quality, topic health, audiences and approximate analytics.

Layout:

* ``functions``  - column expressions (parsing, the cleaning rule, rates).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - table schemas, readers and writers of the warehouse.
* ``plans``      - named jobs taking ``(spark, base_dir)``.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
