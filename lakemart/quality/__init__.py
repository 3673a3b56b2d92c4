"""Data quality checks that detect delivery, load and spelling issues before they reach the marts."""
