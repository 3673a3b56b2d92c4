"""Bronze, silver and gold PySpark jobs for job postings and jobseeker statistics."""

__version__ = "0.1.0"
