"""Named jobs over a folder of input tables: each function takes (spark, folder)."""
