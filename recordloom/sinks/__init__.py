"""Text and Parquet writers, and progress tracking for resuming interrupted jobs."""
