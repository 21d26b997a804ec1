"""Storage layer: bronze files, silver and gold tables, the run log and views."""

from farehouse.lake.folders import Lake

__all__ = ["Lake"]
