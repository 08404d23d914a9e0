"""Pure DataFrame-to-DataFrame steps of settlement, export, audit and analysis.

Nothing in this package writes; the jobs in ``cardsettle.plans`` compose these steps and
persist their results.
"""
