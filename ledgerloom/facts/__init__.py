"""Order lines joined to their dimensions: narrow views for individual analyses and the wide master table."""
