"""Key and domain constraint checks for the cafe, payroll and delivery input tables."""
