"""Column expressions: date rules, literal typing, text helpers."""
