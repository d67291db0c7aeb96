"""Readers for landed input files and writers for committed output tables."""
