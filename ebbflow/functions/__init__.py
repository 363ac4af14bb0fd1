"""Column expressions shared by the operators and queries.  All are built-in
Spark SQL expressions, so they stay inside whole-stage code generation."""
