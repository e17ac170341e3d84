"""Reusable DataFrame operators: ranking, rollups, chains, gaps and merges."""
