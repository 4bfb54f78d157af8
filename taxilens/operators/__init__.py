"""DataFrame -> DataFrame operators.

Fitted statistics (quantiles, medians, modes, vocabularies) are computed by a
single aggregate per fit, collected as a handful of values, and applied as
literals; fitting and applying stay separate so a fit can be reused on a later
month.
"""
