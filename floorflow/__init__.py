"""floorflow: shop-floor productivity analytics on Spark.

Production lots move through a fixed route of stages, and every stage emits a
start and an end event.  floorflow decodes and validates those events, keeps an
append-only event log, and maintains the summaries a plant supervisor reads:
cycle time per lot, items finished per stage and hour, and the average stage
duration per hour, with monthly reports on top.  Everything is expressed with
the DataFrame API so that Catalyst plans it and the work scales with the
cluster; streaming jobs use Structured Streaming with state kept in tables.
"""

__version__ = "0.1.0"
