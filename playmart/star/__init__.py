"""Transforms that build the star-schema tables from song records and log events."""
