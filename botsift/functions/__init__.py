"""Column-level building blocks: text patterns, features, rule scoring, softmax."""
