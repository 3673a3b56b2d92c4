"""Models for imputing missing posting values, forecasting demand, and clustering countries and jobs."""
