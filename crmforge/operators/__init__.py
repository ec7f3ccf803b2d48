"""Table-level operators: mapping, cleaning, checks, keys, links and profiles."""
