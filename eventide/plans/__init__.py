"""Named jobs over the stored tables: one function of (spark, root) each."""
