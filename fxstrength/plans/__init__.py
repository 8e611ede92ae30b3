"""End-to-end jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs from that folder and returns one
lazy DataFrame (jobs whose purpose is to write files write them first, under
the session's checkpoint folder, and return what they read back).
"""
