"""A bronze, silver and gold warehouse for school rosters, attendance and assessments, on Spark."""

__version__ = "0.1.0"
