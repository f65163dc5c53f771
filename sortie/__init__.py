"""sortie: Spark-native processing of airborne measurement campaigns.

The library turns decoded instrument feeds of a research aircraft (navigation and
meteorology, NO/NO2, CO2/CH4, aerosol and black-carbon text files, particle-size
scans and air-sample bottle results) into a common 10-second merged table and the
report tables derived from it.  Every step is a DataFrame transformation that
partitions by flight and time bucket, so it runs the same for one flight on a
laptop or thousands of flights on a cluster.

Layout:

* ``sources``   -- typed readers for the landed tables and raw text files, sinks.
* ``functions`` -- ``Column -> Column`` helpers (time floors, labels, flags).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (resampling with uncertainty, interval joins, point-in-polygon tagging,
  gaps-and-islands, density estimation, size-distribution regridding).
* ``plans``     -- the campaign products composed from the operators.
* ``streaming`` -- incremental versions of the feed products on Structured Streaming.
"""

__version__ = "0.1.0"
