"""Column expressions: cleaning rules, comparisons, row hashes and timezone-naive timestamps."""
