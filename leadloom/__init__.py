"""Leadloom turns reactions to social posts into sales leads using Spark."""

__version__ = "0.1.0"
