"""End-to-end jobs.  Each reads a billing export folder and returns a DataFrame.

Jobs that store results (tables, CSV files, models, replies) write them under an
output folder passed by the caller, or under a fresh folder inside the cluster's
shared checkpoint folder.
"""
