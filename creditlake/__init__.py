"""creditlake: quality-gated lending analytics on Spark.

Extracts of borrowers, loans, pledges and market quotes move through Bronze
(raw rows plus provenance), Silver (standardized rows) and Gold (business
aggregates such as credit exposure per client).  Every table is scored against
a rule book of completeness, uniqueness and validity rules in one scan per
dataset, and every run leaves its quality results and row counts behind as
tables for reconciliation, lineage and replay.

Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
