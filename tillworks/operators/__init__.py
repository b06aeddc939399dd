"""Generic DataFrame operators, independent of the cafe, payroll and delivery domains."""
