"""Query plan helpers that keep data skew, long lineages and wide rows from overloading a task."""
