"""Extraction, export, audit, state and the feed loader."""
