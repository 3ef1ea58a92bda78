"""Readers for the stored inputs and writers for the job outputs."""
