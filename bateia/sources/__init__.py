"""Readers for source system data: delimited text, JSON Lines, spreadsheets and extracts."""
