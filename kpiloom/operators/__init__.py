"""DataFrame operators of the KPI jobs."""
