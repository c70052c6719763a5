"""touchline: league analytics on Spark.

Landed JSON feeds of matches, standings, scorers and teams are validated, flattened and folded
into keyed raw tables by partial upsert; staging models and marts derived from them answer the
usual league questions (table, form, head-to-head, scorers, monthly goals), and column tests
report on every model. Every job is a DataFrame plan, so one competition or thousands run the
same way.
"""

__version__ = "0.1.0"
