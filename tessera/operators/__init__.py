"""DataFrame-to-DataFrame building blocks: joins and lookups, ranking, profiles, cleaning
rules and text counts."""
