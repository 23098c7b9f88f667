"""climgrid: gridded climate analytics on Spark.

Daily latitude/longitude grids are long DataFrames (one row per cell and
day, one column per variable).  Scenario fields such as ``rcp``, ``model``,
``member`` and ``pername`` are ordinary columns, so a whole ensemble of
climatology jobs runs as a handful of grouped Spark queries.

Sub-packages:

* ``functions`` - column expressions (masking, longitude convention,
  Kelvin to Celsius, seasons, period labels, paths, provenance maps).
* ``sources`` - table readers with declared schemas, the file catalog,
  NetCDF import/export and partitioned sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks: current-row
  resolution, gap filling, annual indicators, period means, regional
  weighting, ensemble summaries and data audits.
* ``plans`` - end-to-end jobs composed from the operators (cleaning,
  climatologies, scenario sweeps, published products).
* ``streaming`` - Structured Streaming upserts and running counts.
"""

__version__ = "0.1.0"
