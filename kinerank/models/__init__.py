"""Statistical models fitted on the cohort.

Spark aggregates the data into sufficient statistics whose size depends on the attribute catalog or
the setting labels, never on the number of patients. Only these are processed on the driver.
"""
