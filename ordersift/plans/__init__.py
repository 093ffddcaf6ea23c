"""Batch jobs and reports over order data, composed from sources and operators."""
