"""Readers, parsers and writers for text files, chart and song CSVs, the feed and Parquet tables."""
