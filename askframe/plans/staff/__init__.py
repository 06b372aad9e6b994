"""Jobs for employee, payroll, review, leave and management hierarchy data."""
