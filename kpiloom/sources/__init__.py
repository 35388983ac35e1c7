"""Readers for the KPI jobs' inputs."""

from kpiloom.sources.tables import read_existing, scan_table, table_path

__all__ = ["read_existing", "scan_table", "table_path"]

__all__ += []
