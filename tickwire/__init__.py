"""tickwire: daily price bars from a vendor, through a message topic, into a bar table.

Everything runs as Spark DataFrame jobs:

* ``functions``  column expressions that decode and encode bar messages;
* ``operators``  DataFrame-to-DataFrame steps (classification, latest record per key,
  universe membership, request matching, ordering within a topic partition);
* ``sources``    topic folders (or a Kafka topic) and bar tables, batch and streaming;
* ``plans``      the jobs and reports, each a function of ``(spark, tables_dir)``;
* ``streaming``  the restartable streaming forms of the ingest and topic jobs.
"""

__version__ = "0.1.0"
