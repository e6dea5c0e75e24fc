"""DataFrame -> DataFrame building blocks: amounts, aggregates, joins, ordering, audits."""
