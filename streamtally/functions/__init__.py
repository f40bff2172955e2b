"""Column -> Column helpers. All are built from Spark expressions, so they stay
inside whole-stage code generation and behave the same with ANSI mode on or off."""
