"""Learning analytics for programming-course activity logs, built on Spark.

The package turns a course data set (compile and run events, per-problem
outcomes, final grades, code snapshots and the problem catalogue) into
problem-difficulty reports, per-student feature tables, distribution
summaries, grade models, struggle classifiers and behaviour segments.

Layout:

- ``sources``: declared schemas, loaders, CSV reading and versioned table writes.
- ``functions``: column expressions (event-time parsing, local time, grade bands,
  box-plot statistics, correlation).
- ``operators``: DataFrame-to-DataFrame analyses.
- ``streaming``: Structured Streaming jobs over the event log.
- ``plans``: jobs that load a data-set folder and run one analysis.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
