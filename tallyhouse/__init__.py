"""A payments warehouse on PySpark: validated loads, incremental refresh and reports."""
