"""License rosters and assistant seats."""
