"""retainlift: a Spark-native retention uplift engine.

It types and validates raw subscription, usage, outreach and support
extracts, joins them into one row per subscription and child match (the
account mart), estimates each account's treatment effect of a
customer-success touch with a propensity-weighted two-model learner that is
calibrated on a randomized pilot, and turns scores into outreach lists
behind a revenue gate.  Every step is a DataFrame job, so it scales with the
cluster rather than with one machine.
"""

__version__ = "0.1.0"
