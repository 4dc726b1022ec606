"""gridlake: gridded climate and population data as Spark DataFrames.

Grids are long tables with one row per (time, latitude, longitude) and one
column per variable.  Regridding and zonal statistics are both expressed as a
time-independent weights table joined to the cells and followed by a weighted
``groupBy``, so that every job is an ordinary Catalyst plan.
"""

__version__ = "0.1.0"
