"""flowlens: campaign-finance analytics on Spark.

Audits and deduplicates raw contribution records, resolves every filer to a
candidate or committee, keeps the money that crosses a state line and builds
dashboard tables, leaderboards, audits and streaming views over it.  Every job
is a composition of Spark DataFrame operators; nothing is collected to the
driver except small, bounded parameter lists.
"""

__version__ = "0.1.0"
