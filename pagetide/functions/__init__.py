"""Column expressions for parsing raw text, title rules, trend metrics and labels."""
