"""Payroll: hourly rates and their history, project closures with bonuses, work entries and pay."""
