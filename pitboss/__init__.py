"""pitboss: a daily casino floor report built on Spark DataFrames.

The library reads eight floor feeds (machine meters, rated play sessions,
promotional play, enrolments, table ledgers and three dimensions), computes
the slot, hybrid, table, poker, rated-play, free-play and signup sections
per property and gaming day, and assembles them into one report row per
property and day.  Everything is expressed with the DataFrame API so that
Catalyst plans the scans, joins and aggregations.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
