"""Table builders and analytical plans over the review warehouse."""
