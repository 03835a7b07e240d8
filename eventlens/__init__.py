"""eventlens: shop clickstream and quiz-game analytics on Spark.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and plan
shuffles. I/O lives at the edges (``eventlens.sources``), query jobs that read
the stored tables live in ``eventlens.plans``, and stream jobs in
``eventlens.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
