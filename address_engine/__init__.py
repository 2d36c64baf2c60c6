"""Address cleaning and geocoding on Spark.

The library turns large tables of messy postal addresses into a clean,
append-only table of geocoded locations.  Every step is a function from
DataFrames to DataFrames, so Catalyst sees one declarative plan per job:

* ``sources``   - readers and writers for the source, result and reply tables
* ``functions`` - column expressions (cleaning rules, keys, reply decoding, geodesy)
* ``operators`` - DataFrame operators built from those expressions
* ``plans``     - whole jobs over a folder of tables, one function per job
* ``streaming`` - the same work as Structured Streaming queries
"""

__version__ = "0.1.0"
