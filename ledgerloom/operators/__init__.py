"""Domain-agnostic DataFrame operators: joins, exact quantiles, global ordering, series and statistics."""
