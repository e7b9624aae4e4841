"""Relational building blocks shared by the reports.

Each operator is a DataFrame-to-DataFrame function composed from Spark's
built-in operators, written so that its shuffles are keyed on the grain of
the result and hot keys are split or pre-aggregated before they move.
"""
