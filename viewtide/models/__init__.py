"""Machine learning models for genres, next-week view forecasts, viewer recommendations and comment topics."""
