"""DataFrame-to-DataFrame operators: ratings, dictionaries, co-views, scoring, factor models."""
