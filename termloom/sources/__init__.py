"""Readers for annotation tables, raw delimited files and published mapping files."""
