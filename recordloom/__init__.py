"""Transform raw XML master data, text feeds and database tables into clean records."""

__version__ = "0.1.0"
