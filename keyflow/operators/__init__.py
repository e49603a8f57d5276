"""Operators: changelog tables, joins, running aggregates, stateful folds, sketches."""
