"""faretap: fare-card tap analytics on Spark.

Cleans station and on-board tap feeds, attributes taps to routes, and
publishes daily ridership and revenue reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
