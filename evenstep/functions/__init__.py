"""Column functions. All are made of built-in expressions, so they stay inside generated code."""
