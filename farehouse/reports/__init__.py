"""Read-only reports: functions that take DataFrames and return a DataFrame.

By convention, ``raw`` is the raw trips with their ``source_file``, ``zones`` is the location
dimension and ``log`` is the run log. Trips are aggregated by their compact code columns first;
labels, shares and ranks are added after aggregation.
"""
