"""recinto: Spark jobs that consolidate open-data feeds of cultural venues.

Publishers list museums, cinemas and public libraries as CSV files. The jobs
fetch and land those files, parse them into record tables, map the three
layouts onto one canonical venue table with gap-free ids, and publish
per-province cinema summaries and multi-level venue counts. Everything is
expressed as DataFrame plans so that Catalyst and AQE choose the physical
strategy; see ``recinto.plans`` for the jobs and ``recinto.operators`` for
the reusable DataFrame operators they are built from.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
