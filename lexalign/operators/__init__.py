"""DataFrame operators: sentences, TF-IDF, similarity joins, change feeds, duplicates."""
