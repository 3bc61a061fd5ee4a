"""Machine learning models trained on catalog, chart, listening history and book data."""
