"""DataFrame -> DataFrame building blocks of the KPI and coverage jobs."""
