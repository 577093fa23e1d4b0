"""shoplens: Spark jobs that turn marketplace order exports and product catalogs into sales tables
and reports."""

__version__ = "0.1.0"
