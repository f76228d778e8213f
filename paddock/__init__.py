"""paddock: racing crawl data, staged, modelled and checked on Apache Spark.

The package turns stored crawl output (spider items, the item envelope,
crawl runs, fetched pages, crawl events and metric samples) into typed
staging tables, a star schema of tracks, horses, people and races, news
sentiment marts, data-quality reports and monitoring alerts.  Every job is
a function from DataFrames to DataFrames, so Catalyst plans the whole chain
and the work scales with the cluster.
"""

__version__ = "0.1.0"
