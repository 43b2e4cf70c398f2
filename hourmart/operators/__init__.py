"""DataFrame -> DataFrame operators: configuration, headers, models, checks, planning, analytics,
time series, spatial search and learning.  Queries that can be stated in SQL ship a ``<query>.sql``
file beside this package."""
