"""Named queries: each takes (spark, directory of the tables) and returns a DataFrame."""
