"""Composite keys used throughout the library."""

TRIAL_KEY = ("patient_id", "file_name")
"""Identifies a trial recording."""

UNIT_KEY = ("patient_id", "hand")
"""Identifies a patient's hand, the unit within which settings are ranked."""

SETTING_KEY = (*UNIT_KEY, "condition")
"""Identifies a medication and stimulation setting tested on one hand."""

CELL_KEY = (*SETTING_KEY, "attribute")
"""Identifies a movement attribute measured under one setting."""
