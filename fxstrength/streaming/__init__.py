"""Incremental and streaming maintenance of the clean bar table and its reports."""
