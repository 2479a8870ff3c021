"""Readers for the input tables and for incoming NetCDF, GeoJSON and CSV files."""
