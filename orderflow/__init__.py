"""orderflow: order analytics on Spark.

Order records arrive as CSV files in one of two nine-column layouts (V1 and
V2).  Every report is a plain DataFrame -> DataFrame function, so the same
code runs over a typed archive in batch and over a file stream in Structured
Streaming.  See README.md for the module map.
"""

from orderflow.layouts import V1, V2, Layout, layout_for

__all__ = ["V1", "V2", "Layout", "layout_for"]
