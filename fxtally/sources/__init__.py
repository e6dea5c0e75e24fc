"""Readers and writers: loaded tables, landed CSV and NDJSON, rate responses, the rates service, catalog tables."""
