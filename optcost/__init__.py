"""optcost: option costing and profit analytics on Spark.

The library turns raw vehicle option sales and an option cost file into
costed sales lines (production cost and profit per sold option), and
builds the reports, data-quality checks, landing jobs and streaming
variants around that costing.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own DataFrame API,
so Catalyst can push filters, prune columns and choose join strategies.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
