"""millrun: manufacturing and supply-chain analytics on Spark.

The library turns raw ERP extracts (stock, production orders, routing steps,
component demand, supplier schedules, shipments, adjustments and quality
blocks) into typed tables and answers planning questions over them: does
stock cover demand, which deliveries are invoiced, where does each order
wait, and which disturbances explain today's shortages.

Every job is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scan and
plans the shuffles.  Only the sinks in :mod:`millrun.sources.store` and the
refresh jobs in :mod:`millrun.plans.refresh` write anything.
"""

__version__ = "0.1.0"
