"""DataFrame -> DataFrame building blocks: cleaning, joins, windows, statistics."""
