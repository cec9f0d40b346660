"""Column expressions: record parsing, the cleaning rule and KPI ratios."""
