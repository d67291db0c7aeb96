"""Data-quality checks on the exports, the post sheet and the warehouse."""
