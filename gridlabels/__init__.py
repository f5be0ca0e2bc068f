"""gridlabels: county-hour power-outage labels built with Spark.

The library turns landed utility outage-map responses into one outage record
table, places each record in a US county (by code, by name or by point in
polygon), rolls records up into sparse county-hour labels, compares those
labels with an official county-hour series, audits collection cadence and
triages candidate outage-map URLs.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions; ``gridlabels.plans`` wires them to
stored tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
