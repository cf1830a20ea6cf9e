"""hoopflow: a Spark-native analytics engine for basketball shot events.

Shots move from relational source tables into a keyed event topic, land as raw
JSON lines (bronze), are cleaned and enriched (silver), and are aggregated into
player, game, period and zone tables (gold) that dashboards query.  Every step
is a DataFrame transformation, so the same code runs on a laptop and on a large
cluster.

Layout:

* ``functions`` - Column expressions (shot metrics, JSON payload decoding,
  court geometry).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources``   - readers and writers for tables, bronze lines, the topic and
  the catalog.
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs over the topic and landed lines.
"""

__version__ = "0.1.0"
