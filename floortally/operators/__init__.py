"""``DataFrame -> DataFrame`` transformations for matching and counting ballots, and the generic utilities they use."""
