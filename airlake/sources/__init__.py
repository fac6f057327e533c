"""Input tables, JSON page parsing and the staging formats."""
