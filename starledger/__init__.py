"""Sales analytics on a three-table star schema: loading, validation, reporting and incremental updates."""

__version__ = "0.1.0"
