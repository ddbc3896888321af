"""Column expressions built from Spark's own functions: text, URLs, agents, calendar, addresses."""
