"""End-to-end queries and the batch jobs, each a function of a session and
the folder (or locations) of its input tables."""
