"""Readers: the upload listing, landed rows, CSV and spreadsheet files, stored tables."""
