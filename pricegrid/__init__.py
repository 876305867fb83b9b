"""pricegrid: Spark jobs that turn stored grocery listing pages and landed
product cards into one comparable beer price catalog, plus the reports,
history, matching and export jobs a data team runs on that catalog."""

__all__ = ["__version__"]
__version__ = "0.1.0"
