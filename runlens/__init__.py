"""runlens: Spark jobs for the data behind SMS health programmes.

The package turns landed exports of a messaging-flow platform (flow runs, flow
definitions, contacts, groups, messages) and the spreadsheets around them
(enrolment rosters, clinic lists, field reports) into analysable tables and
outbox tables of contact changes.

Layout:

* ``runlens.sources``   -- declared schemas, table loading, CSV scans and sinks
* ``runlens.functions`` -- column expressions (text, phones, dates, JSON)
* ``runlens.operators`` -- DataFrame -> DataFrame building blocks
* ``runlens.plans``     -- end-to-end jobs, each taking ``(spark, root)``
* ``runlens.streaming`` -- Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
