"""DataFrame operators: dedupe, rule tagging, foreign-key flags, merges and sketches."""
