"""DataFrame-to-DataFrame steps of the cleaning and scoring pipeline."""
