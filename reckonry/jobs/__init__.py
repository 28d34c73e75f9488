"""Scheduled jobs that read inputs, apply operators and publish tables to the lake.

Every job can be safely rerun after an interruption at any point. Daily jobs take their run date
as an argument and never read the system clock.
"""
