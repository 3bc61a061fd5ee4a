"""Console output helpers for CLI commands."""

from pyspark.sql import DataFrame

MAX_DISPLAY_ROWS = 100


def show(df: DataFrame, max_rows: int = MAX_DISPLAY_ROWS) -> None:
    """Print the first `max_rows` rows without truncating values."""
    df.show(max_rows, truncate=False)


def show_counts(df: DataFrame, column: str) -> None:
    """Print the row count for each distinct value of a column."""
    show(df.groupBy(column).count().orderBy(column))
