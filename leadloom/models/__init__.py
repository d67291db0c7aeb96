"""Machine learning models for scoring, forecasting and clustering."""
