"""keepsake: long-term archiving of a cloud warehouse's audit and usage views on Spark.

Subpackages:

* ``sources`` — the ten feed definitions, source scans, and the append-only
  archive tables (one committed directory per batch);
* ``operators`` — the incremental rules (marks, cursor filter, strict and
  null-safe anti joins, stamps, lookback, newest per identity), additive
  schema evolution, and exact bounded-memory percentiles;
* ``functions`` — UTC time helpers, nested object-list parsing, statement
  fingerprints;
* ``plans`` — staging loads, promotion, whole-archive runs and the reports
  (security, governance, lineage, cost, performance);
* ``streaming`` — archiving from arriving files and windowed alert streams.

``python -m keepsake --views ... --archive ...`` runs the archive.
"""
