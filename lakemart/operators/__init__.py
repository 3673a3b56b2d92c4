"""Domain-independent DataFrame operators. All of them handle heavily skewed keys."""
