"""copperline: monthly police open-data archives as Spark tables, marts, reports and checks."""

__version__ = "0.1.0"
