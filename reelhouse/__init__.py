"""reelhouse: reports and layered loads for a film-rental store, written for Spark.

The library answers relational questions about a rental store (films, copies,
renters, rentals, payments) with PostgreSQL's NULL and ordering rules, and
moves the store's tables and a daily out-of-stock feed through bronze, silver
and warehouse layers.  Everything is expressed with DataFrame operators so
that Catalyst plans the work and nothing is gathered on the Spark driver.

Packages:
    sources    reading and writing tables, layers, landed files, CSV, JDBC
    functions  column expressions (labels, elapsed hours, text folding, JSON)
    operators  reusable relational steps (current rows, anti joins, top-N with
               ties, conditional counts, merges, runs, graph walks)
    plans      the reports and jobs themselves
    streaming  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
