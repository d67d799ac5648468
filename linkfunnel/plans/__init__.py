"""Query plans: DataFrame-to-DataFrame transformations over the event tables."""
