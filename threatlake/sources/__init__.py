"""Readers that convert landed responses, watchlists and user-supplied tables to records. None of them fetch data."""
