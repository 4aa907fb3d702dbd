"""Column expressions shared by the jobs: tokenizing, parsing, colour maths."""
